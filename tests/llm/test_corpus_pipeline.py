"""The pipeline on odd rows, and its operators on tables with unusual extra columns.

All texts are made up for the tests.
"""

import random

import corpus_pipeline
from airshed.llm import line_dedup, mixing, near_duplicates, quality_rules

COMMON = "the of and to in is that for with was".split()


def prose(seed, n=120):
    rng = random.Random(seed)
    words = [rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choices("abdeilmnorstu", k=rng.randint(3, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


def test_extra_columns_survive_every_stage(spark):
    extra = ["_m", "_cut", "_copy_key", "_row_key", "meta.url", "row", "copy_key", "carried", "membership"]
    rows = [(i, prose(i % 10), "en", *(f"{name} {i}" for name in extra)) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *extra])
    results = [
        quality_rules.keep_good(docs),
        line_dedup.remove_repeated_passages(docs).drop("lines_removed", "emptied"),
        near_duplicates.drop_near_duplicates(docs),
        mixing.mix_documents(docs, docs.withColumn("domain", docs.lang)),
    ]
    for result, count in zip(results, (12, 12, 10, 12), strict=True):
        assert result.columns == docs.columns
        found = result.collect()
        assert len(found) == count
        assert all(r[3:] == rows[r.doc_id][3:] for r in found)


def test_pipeline_on_odd_rows(spark, tmp_path):
    texts = [prose(i) for i in range(20)]
    texts[3] = texts[3].replace("\n", " ")  # without lines, only the comparison of n-grams finds its near copy
    near = texts[3].replace(texts[3].split()[50], "changed", 1)
    odd = [None, "", " \n\t", "too short", texts[0], near, prose(99, 20_000)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts + odd)]
    rows += [rows[1], rows[1], (None, prose(50), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*range(20), 26, None}
    assert sum(r.piece == 0 for r in pieces) == 22
    assert sum(r.doc_id == 26 for r in pieces) > 10
