"""End-to-end pipeline tests on a corpus with one test case per stage. The insults and credential are synthetic."""

import corpus_pipeline
from chartmill.scratch import materialize
from tests.llm.support import (
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_toxicity import insulting
from tests.support import as_multiset

CLEAN_DOCS = [
    (n, generate_text(f"clean {n}", 100), "en", f"src{n % 12}") for n in range(200)
]
TOXIC_DOCS = [(n, insulting(n), "en", "src0") for n in range(200, 260)]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, f"{CLEAN_DOCS[1][1]} and more"),
    CLEAN_DOCS[2],
    (303, ""),
]
EDGE_CASE_DOCS = [(302, None), (None, generate_text("no id", 30_000))]
CONTAMINATED_DOCS = [
    (400, f"{generate_text('leak', 50)} {generate_text('question', 12)}")
]
DOCS_WITH_SECRETS = [(500, f"{generate_text('secret', 50)} password: made-up-1234 end")]


def test_each_stage_processes_the_previous_stage_output(narrow, tmp_path):
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + EDGE_CASE_DOCS
        + CONTAMINATED_DOCS
        + DOCS_WITH_SECRETS
    )
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, generate_text("question", 12))],
    )
    docs = input_docs = with_clashing_columns(documents(narrow, rows))

    removed = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs = docs
        docs = materialize(stage(narrow, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        removed.append(
            as_multiset(previous_docs.select("doc_id", "text"))
            - as_multiset(docs.select("doc_id", "text"))
        )
    assert removed == [
        as_multiset(row[:2] for row in expected_rows)
        for expected_rows in (
            TOXIC_DOCS,
            DUPLICATE_DOCS,
            CONTAMINATED_DOCS,
            DOCS_WITH_SECRETS,
        )
    ]
    masked = docs.filter("doc_id = 500").first()
    assert masked.text.endswith(" password: [SECRET] end") and masked.n_chars == len(
        masked.text
    )

    mixture_rows = corpus_pipeline.STAGES[-1][1](narrow, docs, data_dir).collect()
    assert sum(row.taken_tokens for row in mixture_rows) == round(
        0.8 * (200 * 100 + 30_000 + 53)
    )


def test_empty_corpus_passes_through_all_stages(narrow, tmp_path):
    result = corpus_pipeline.run(narrow, write_corpus(tmp_path))
    assert result.count() == 0 and result.columns[-3:] == [
        "domain",
        "epoch",
        "taken_tokens",
    ]
