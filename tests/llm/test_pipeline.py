from collections import Counter

import corpus_pipeline
from starloom.llm.tokens import Tokenizer
from starloom.runtime import scratch_table
from tests.llm.documents import (
    documents,
    labels,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "Subscribe to the made-up newsletter."


def write_labels(spark, data_dir, rows):
    labels(spark, rows).toDF("doc_id", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality = [(n, generate_text(n, 30 + 20 * (n % 50))) for n in range(100, 200)]
    low_quality = [
        (n, generate_text(n).upper().replace(" ", "!! ")) for n in range(200, 240)
    ]
    with_footer = [(n, f"{generate_text(n)}\n{FOOTER}") for n in range(300, 304)]
    near_duplicates = [
        (400, generate_text(400, 3000)),
        (401, generate_text(400, 3000) + " Again."),
    ]
    write_labels(spark, tmp_path, [(n, int(n < 200)) for n in range(100, 240, 2)])

    docs = edge_case_documents(
        spark, high_quality + low_quality + with_footer + near_duplicates
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        output_df = scratch_table(stage(spark, docs, str(tmp_path)))
        outputs.append(output_df.collect())
        docs = with_conflicting_columns(output_df)
    filtered, line_deduped, near_deduped, mixed, packed = outputs
    assert all(
        list(rows[0].asDict()) == corpus_pipeline.COLUMNS for rows in outputs[:-1]
    )

    def get_ids(rows):
        return {row.doc_id for row in rows if row.doc_id in range(1000)}

    assert (
        get_ids(filtered)
        == get_ids(line_deduped)
        == {doc_id for doc_id, _ in high_quality + with_footer + near_duplicates}
    )
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [303]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert get_ids(near_deduped) == get_ids(line_deduped) - {401} and len(
        set(near_deduped)
    ) == len(near_deduped)
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)

    encode = Tokenizer().encoding().encode_ordinary
    token_count_diffs = Counter()
    for row in mixed:
        token_count_diffs[row.doc_id] += len(encode(row.text)) + 1
    for row in packed:
        token_count_diffs[row.doc_id] -= row.n_tokens
    assert set(token_count_diffs.values()) == {0}

    expected = Counter(
        (row.doc_id, token) for row in mixed for token in encode(row.text)
    )
    actual = Counter((row.doc_id, token) for row in packed for token in row.input_ids)
    end_of_text = Tokenizer().end_of_text
    assert {
        key: count for key, count in actual.items() if key[1] != end_of_text
    } == expected


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert "batch_id" in packed.columns and packed.collect() == []
