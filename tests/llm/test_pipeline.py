import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from medsift.llm import byte_pairs, queries, tables
from medsift.workspace import materialize
from tests.llm.corpus import to_multiset
from tests.llm.test_quality import generate_text


def write_corpus(output_dir, rows, trusted_ids, benchmark_items):
    def write_table(name, **columns):
        arrays = {
            column: pa.array(
                values,
                pa.string() if column in ("text", "lang", "keep") else pa.int64(),
            )
            for column, values in columns.items()
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")

    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    constant_columns = {"lang": ["xx"] * len(rows), "keep": ["unrelated"] * len(rows)}
    write_table(
        "documents",
        doc_id=ids,
        text=texts,
        **constant_columns,
        n_chars=[None] * len(rows),
    )
    write_table("labels", doc_id=trusted_ids, quality=[1] * len(trusted_ids))
    write_table("benchmark", item_id=range(len(benchmark_items)), text=benchmark_items)
    return str(output_dir)


def test_each_stage_filters_or_transforms_its_injected_rows(spark, tmp_path):
    clean_texts = {doc_id: " ".join(generate_text(300, doc_id)) for doc_id in range(40)}
    benchmark_item = " ".join(generate_text(60, 70))
    base_text = " ".join(generate_text(300, 71))
    # Synthetic rows: low-quality text, duplicates, benchmark contamination and an email address.
    injected_rows = [
        (50, clean_texts[1].upper().replace(" ", "!! ")),
        (51, None),
        (2, clean_texts[2]),
        (None, clean_texts[3]),
        (52, clean_texts[4] + " bal"),
        (53, f"{' '.join(generate_text(200, 72))} {benchmark_item}"),
        (54, f"{base_text} jo@example.org"),
    ]
    data_dir = write_corpus(
        tmp_path,
        [*clean_texts.items(), *injected_rows],
        list(clean_texts),
        [benchmark_item],
    )
    docs_df = tables.documents(spark, data_dir)
    surviving_ids_by_stage = [
        [2, None, 52, 53, 54],
        [53, 54],
        [54],
        [54],
        [54],
    ]
    for (name, stage), ids in zip(
        corpus_pipeline.STAGES, surviving_ids_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            (n,) for n in [*clean_texts, *ids]
        ), name
        assert docs_df.dtypes == input_df.dtypes or name == "byte_pair_encoding"

    expected = {**clean_texts, 54: f"{base_text} [EMAIL]"}
    assert to_multiset(input_df.select("doc_id", "n_chars")) == to_multiset(
        (n, len(t)) for n, t in expected.items()
    )
    decoded_df = byte_pairs.decode(docs_df.drop("n_tokens"), queries.BYTE_RANKS)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text.encode()) for doc_id, text in expected.items()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert (result_df.columns, result_df.count()) == (["doc_id", "ids", "n_tokens"], 0)
