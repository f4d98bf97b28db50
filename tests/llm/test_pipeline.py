"""The corpus pipeline on made-up documents: what goes, what stays, however the files are split."""

import random

import pytest

import corpus_pipeline

COMMON = "the of and to in a is that for it on with".split()


def sentences(seed, n=120):
    rng = random.Random(seed)
    rare = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randint(3, 8)))
    return " ".join(rng.choice(COMMON) if rng.random() < 0.4 else rare() for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    item = sentences(900, 40)
    texts = {i: sentences(i) for i in range(60)}
    texts |= {100: texts[3], 101: texts[3] + " more", 102: f"{sentences(50)} {item} {sentences(51)}", 103: "too short", 104: None, 105: f"{sentences(60)} Write to ann@example.com today."}
    path = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame([(i, t, "en", "site", len(t or ""), "x") for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long, row string")
    docs.coalesce(1).write.option("parquet.block.size", 4096).parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_documents_that_stay_do_not_depend_on_file_splits(spark, tables):
    kept = []
    for size in ("128m", "2k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            docs = spark.read.parquet(f"{tables}/documents.parquet")
            for _, stage in corpus_pipeline.STAGES[:-1]:
                columns = docs.columns
                docs = stage(spark, docs, tables)
                assert docs.columns == columns
                docs = docs.checkpoint()
            kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert kept[0] == kept[1]
    assert len(set(kept[0]) & {3, 100, 101}) == 1
    assert set(kept[0]) - {3, 100, 101} == {*range(60), 105} - {3}
    assert kept[0][105].endswith("Write to [EMAIL] today.")


def test_all_stages_end_in_token_ids(spark, tables):
    assert corpus_pipeline.run(spark, tables).count() == 61
