from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.support import EDGE_CASE_DOCUMENTS, prose

# A synthetic insult used as toxic test data.
TOXIC_TEXT = "you grumblewart snarkface"


@pytest.fixture(scope="module")
def corpus(documents, table, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    labelled = [
        (1000 + n, f"{prose(1000 + n)} {TOXIC_TEXT * (n % 4 == 0)}", "en", "ab"[n % 2])
        for n in range(80)
    ]
    one_line = prose(20, words=200, per_line=200)
    filter_cases = [
        (20, one_line),
        (21, one_line + " Nearly."),
        (22, prose(22)),
        (23, prose(22)),
        (24, f"{prose(24)}\n{prose(22)}"),
        (25, f"{TOXIC_TEXT} {prose(25)}"),
    ]
    documents(*labelled, *filter_cases, *EDGE_CASE_DOCUMENTS).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    labels = [(1000 + n, int(n % 4 == 0)) for n in range(80)]
    table("doc_id bigint, toxic int", *labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return input_dir


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Run the pipeline and return its input and each stage's output, keyed by "input" and stage name."""
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, input_dir: stage_inputs.append(docs) or stage(
            spark, docs, input_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in STAGES],
        )
        result = corpus_pipeline.run(spark, corpus)
    return dict(zip(["input", *dict(STAGES)], [*stage_inputs, result], strict=True))


def count_doc_ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_intermediate_stages_preserve_document_schema(outputs):
    expected = outputs["input"].select(*DOCUMENT_COLUMNS).dtypes
    assert [outputs[name].dtypes for name, _ in STAGES[:-1]] == [expected] * 4


def test_each_filter_removes_only_expected_content(outputs):
    assert set(
        count_doc_ids(outputs["input"]) - count_doc_ids(outputs["toxicity"])
    ) == {25, *range(1000, 1080, 4)}
    assert count_doc_ids(outputs["toxicity"]) - count_doc_ids(
        outputs["line_dedup"]
    ) == {23: 1}
    deduplicated = outputs["line_dedup"].filter("doc_id = 24").first()
    assert (deduplicated.text, deduplicated.n_chars) == (prose(24), len(prose(24)))
    assert count_doc_ids(outputs["line_dedup"]) - count_doc_ids(
        outputs["jaccard_join"]
    ) == {21: 1, 2: 1}


def test_all_mixed_rows_are_encoded(outputs):
    assert max(count_doc_ids(outputs["mixing"]).values()) == 3
    assert count_doc_ids(outputs["sentencepiece"]) == count_doc_ids(outputs["mixing"])
    assert (
        outputs["sentencepiece"]
        .filter("element_at(ids, -1) != 2 OR size(ids) != n_tokens")
        .isEmpty()
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_accepts_empty_input_with_extra_columns(spark, documents, corpus, name):
    assert dict(STAGES)[name](spark, documents(), corpus).isEmpty()
