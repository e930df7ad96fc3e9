import pytest

import corpus_pipeline
from quaywork.llm import queries
from quaywork.storage.scratch import ScratchSpace
from tests.llm.corpora import make_documents_table, generate_text, write_table


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    rows = [(n, generate_text(n, 200 + n), "aa") for n in range(150)]
    long_text = generate_text(500, 8000)
    # The email address is synthetic test data.
    pii_text = f"{generate_text(501, 300)} kalo@mail.example.com"
    injected_rows = [
        (200, generate_text(1, 200, "cc"), None),
        (201, None, "aa"),
        (202, rows[5][1].upper(), "aa"),
        (203, long_text, "aa"),
        (204, f"{long_text} mi", "aa"),
        (205, pii_text, "aa"),
    ]
    data_dir = write_table(
        tmp_path, "documents", make_documents_table(rows + injected_rows)
    )
    chunks = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert {chunk.doc_id for chunk in chunks} == {*range(150), 203, 205}

    def get_ids(doc_id: int) -> list[int]:
        return (
            memoryview(b"".join(c.ids for c in chunks if c.doc_id == doc_id))
            .cast("I")
            .tolist()
        )

    assert get_ids(203) == [*tokenizer.encode(long_text).ids, 0]
    assert "@" in tokenizer.decode(get_ids(205)) and "example" not in tokenizer.decode(
        get_ids(205)
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"], indirect=True)
def test_stages_handle_edge_cases_and_preserve_schema(spark, corpus):
    df = queries.read_input(spark, corpus, "documents")
    with ScratchSpace(spark) as scratch:
        results = [
            scratch.write(stage(spark, df, corpus))
            for _, stage in corpus_pipeline.STAGES
        ]
        filtered_df, deduplicated_df, redacted_df, packed_df = results
        assert (
            filtered_df.dtypes
            == deduplicated_df.dtypes
            == redacted_df.dtypes
            == df.dtypes
        )
        assert filtered_df.count() == df.filter(r"text RLIKE r'\p{L}'").count()
        assert (
            redacted_df.count() == df.count() == packed_df.filter("piece = 0").count()
        )
        assert redacted_df.filter("NOT n_chars <=> length(text)").isEmpty()
