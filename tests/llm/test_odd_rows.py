"""Contract tests for all document operators: edge-case rows, passthrough columns and empty tables."""

import pytest
from pyspark.sql.functions import lit

from chartmill.llm import queries
from chartmill.llm.decontamination import measure_contamination
from chartmill.llm.mixing import Mixture, sample_mixture
from chartmill.llm.near_duplicates import near_duplicate_classes
from chartmill.llm.quality import remove_frequent_lines, with_text_signals
from chartmill.llm.secret_scan import find_secrets
from chartmill.llm.token_counts import count_tokens, load_vocabulary
from chartmill.llm.toxicity import Dictionaries, ToxicityModel, score_toxicity
from chartmill.operators.frames import quoted
from tests.llm.support import (
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import as_multiset

EDGE_CASE_ROWS = [
    (None,),
    (None, "a text"),
    (1, ""),
    (2, None, "en", "a"),
    (3, "a text"),
]
EDGE_CASE_ROWS += [(3, generate_text(3, 40), "en", "a", 9)] * 4
# Each operator is keyed by one of its output columns.
OPERATORS = {
    "score": lambda docs: score_toxicity(
        docs, ToxicityModel(Dictionaries(b"", b""), 0, (0,), (0.0,))
    ),
    "spans": find_secrets,
    "n_hit": lambda docs: measure_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "epoch": lambda docs: sample_mixture(
        docs, Mixture(levels=("lang", "source")), lit(1)
    ),
    "n_words": with_text_signals,
    "depleted": remove_frequent_lines,
    "class_id": near_duplicate_classes,
    "n_tokens": lambda docs: count_tokens(
        docs, load_vocabulary(queries.VOCABULARY), chunk_chars=100, overlap_chars=30
    ),
}
QUERY_COLUMNS = {
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.secret_findings: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.training_mixture: "doc_id:bigint,domain:string,lang:string,source:string,epoch:int,taken_tokens:bigint",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.duplicate_classes: "doc_id:bigint,class_id:bigint,class_size:bigint,kept:boolean",
    queries.document_tokens: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
}


@pytest.mark.parametrize("finding", OPERATORS)
def test_preserves_rows_and_extra_columns_and_overwrites_existing_output_column(
    strained, finding
):
    docs = with_clashing_columns(documents(strained, EDGE_CASE_ROWS))
    result = OPERATORS[finding](docs.withColumn(finding.upper(), lit("stale")))
    rows = result.select(*map(quoted, docs.columns), finding).collect()
    assert as_multiset(row[:-1] for row in rows) == as_multiset(docs)
    assert "stale" not in [row[finding] for row in rows]
    assert len({str(row[finding]) for row in rows if row.n_chars == 9}) == 1


@pytest.mark.parametrize("query", QUERY_COLUMNS, ids=lambda query: query.__name__)
def test_empty_tables_yield_empty_result_with_expected_schema(narrow, tmp_path, query):
    result = query(narrow, write_corpus(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{QUERY_COLUMNS[query]}")
    assert result.count() == 0
