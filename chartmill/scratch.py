"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from chartmill.filesystem import NewFolder, qualify_path
from chartmill.session import scoped_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]

_run_folders: dict[tuple[str, str], NewFolder] = {}
_run_folders_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_changed_settings: dict[SparkSession, ExitStack] = {}
_active_contexts_lock = Lock()


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> NewFolder:
    """A new folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    root = _shared_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = NewFolder(
                spark, qualify_path(spark, root), "chartmill"
            )
            _run_folders[run_key].remove_at_exit()
    return NewFolder(spark, _run_folders[run_key].path, prefix)


def _materialize_to_parquet(rows: DataFrame, folder: NewFolder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate the DataFrame once by writing it to Parquet and reading it back.

    This truncates lineage like a checkpoint, but downstream queries can still prune columns and the
    planner gets accurate size statistics.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "rows")
    )


def materialize_if_any(rows: DataFrame) -> DataFrame | None:
    """Like :func:`materialize`, but delete the files and return None if the result is empty."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    if (result := _materialize_to_parquet(rows, folder)).isEmpty():
        folder.remove()
        return None
    return result


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        folder.remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Threads share a session's settings, so contexts are reference-counted: the first to enter applies the settings
    and the last to exit restores the previous values.
    """
    with _active_contexts_lock:
        if not _active_context_counts[spark]:
            _changed_settings[spark] = ExitStack()
            _changed_settings[spark].enter_context(
                scoped_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
            )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _active_contexts_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _changed_settings.pop(spark).close()


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose files are all deleted when the context exits.

    Within the context, each step's shuffle files are deleted as soon as its result is written, so a multi-step job
    needs disk space for its largest step rather than all steps combined. Use :func:`materialize` for results that
    must outlive the context.
    """
    with _shuffle_cleanup_enabled(spark), ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))
