"""End-to-end pipeline tests on a synthetic corpus with one defect of each type."""

from random import Random

import corpus_pipeline
from rollbook.storage.scratch import materialize
from tests.llm.support import documents, reference_token_ids, random_text, table
from tests.support import rows_of


def write_benchmark(spark, folder, *items):
    benchmark_df = table(spark, "item_id long, text string", enumerate(items))
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    rng = Random(0)
    clean_texts = [random_text(rng, 20) for _ in range(60)] + [random_text(rng, 5000)]
    benchmark_item = random_text(rng, 4)
    bad_docs_by_stage = [
        {
            100: None,
            101: "",
            102: clean_texts[0].replace(" ", "### "),
            103: "buy " * 200,
            None: clean_texts[4],
        },
        {-1: clean_texts[1].lower()},
        {104: f"{clean_texts[2]} One more."},
        {105: f"{random_text(rng, 10)} {benchmark_item}"},
    ]
    rows = [
        *enumerate(clean_texts),
        (3, clean_texts[3]),
        *(row for bad_docs in bad_docs_by_stage for row in bad_docs.items()),
    ]
    docs_df = input_df = table(
        spark, "doc_id long, text string, lang string", [(*r, None) for r in rows]
    )
    write_benchmark(spark, tmp_path, benchmark_item)

    expected_ids = {doc_id for doc_id, _ in rows}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), bad_docs in zip(filters, bad_docs_by_stage, strict=True):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, tmp_path)),
            expected_ids - bad_docs.keys(),
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {doc_id for (doc_id,) in rows_of(docs_df, "doc_id")} == expected_ids
    token_counts_df = pack(spark, docs_df, tmp_path).groupBy("doc_id").sum("length")
    assert rows_of(token_counts_df) == [
        (n, len(reference_token_ids(text)) + 1) for n, text in enumerate(clean_texts)
    ]


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path)
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/packed"])
    assert spark.read.parquet(f"{tmp_path}/packed").collect() == []
