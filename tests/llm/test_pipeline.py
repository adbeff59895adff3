"""Every stage on documents made up for its purpose, and the whole on a small table."""

import random

import pytest

import corpus_pipeline as p

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    return "\n".join(" ".join(word() for _ in range(30)).capitalize() + "." for _ in range(n // 30))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    good = [(i, prose(i)) for i in range(60)]
    junk = [(100 + i, " ".join(f"{w.upper()}!!" for w in prose(i).split())) for i in range(40)]
    texts = good + junk + [(200, prose(3)), (201, prose(900) + "\n" + prose(4, 30)), (202, prose(901) + " " + prose(77)), (203, None), (204, ""), (None, prose(902))]
    rows = [(i, t, None, None, len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100)) for i, _ in good + junk]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", prose(77, 30)), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_decide_and_keep_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    everything = ids(docs)
    good = p.keep_good_text(spark, docs, tables)
    assert everything - ids(good) - {203, 204} == set(range(100, 140)) and good.columns == docs.columns
    single = p.drop_repeated_lines(spark, docs, tables)
    assert everything - ids(single) >= {200} and not everything - ids(single) & set(range(60)) and single.schema == docs.schema
    shorter = single.filter("doc_id = 201").first()
    assert shorter.text == prose(900) and shorter.n_chars == len(shorter.text)
    apart = p.drop_near_duplicates(spark, docs, tables)
    assert everything - ids(apart) == {200, 204} and apart.columns == docs.columns
    clean = p.drop_benchmark_text(spark, docs, tables)
    assert everything - ids(clean) == {202} and clean.columns == docs.columns


def test_whole_run_packs_what_is_left(spark, tables):
    packed = p.run(spark, tables).toPandas()
    assert set(range(60)) <= set(packed.doc_id.dropna()) and not {200, 202, *range(100, 140)} & set(packed.doc_id)


@pytest.mark.parametrize("name, stage", p.STAGES)
def test_empty_table_and_clashing_columns(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "'x' as score", "1 as line", "2 as row", "3 as id", "4 as fp")
    none = stage(spark, docs.limit(0), tables)
    assert none.count() == 0 and (name == "packing" or none.columns == docs.columns)
    some = stage(spark, docs.limit(30), tables)
    assert some.count() and (name == "packing" or {r.score for r in some.collect()} == {"x"})
