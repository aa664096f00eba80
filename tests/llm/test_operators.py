"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import line_dedup, mixing, near_duplicates, packing, quality_rules, topk_search, toxicity, warc
from airshed.llm import cotraining, language_id
from airshed.llm.membership import may_contain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("r", "n", "st", "lla", "ven", "do")]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "xx", None, None) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def odd_texts():
    return [None, "", " \n\t", "one", "one two", prose(1), prose(1), prose(2, 30_000), "\n".join(["same"] * 9), "é ü 漢字 " * 20]


def test_near_duplicates_match_brute_force(spark):
    base = prose(3, 150).split()
    near = []
    for seed in range(40):  # copies with some words replaced
        rng, words = random.Random(seed), list(base)
        for at in rng.sample(range(len(words)), rng.randint(0, 6)):
            words[at] = f"x{rng.random()}"
        near.append(" ".join(words))
    texts = odd_texts() + near + [prose(s) for s in range(10, 40)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(texts))), Counter()
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
            links.update((a, b))
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (root[i], links[i]) for i in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_texts_under_one_id_are_kept_or_dropped_on_their_own(spark):
    rows = [(1, prose(1)), (5, prose(1)), (5, prose(2)), (5, prose(3)), (5, prose(3)), (6, prose(3)), (7, None), (7, prose(4)), (None, prose(2)), (None, prose(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect())
    assert got == Counter([(1, prose(1)), (5, prose(2)), (5, prose(3)), (7, None), (7, prose(4)), (None, prose(2)), (None, prose(5))])


def test_membership_never_turns_a_present_key_away(spark):
    keys = spark.range(0, 4000, 2).selectExpr("xxhash64(id) as key")
    held = may_contain(keys, "key")
    passed = {r.id for r in spark.range(4000).selectExpr("id", "xxhash64(id) as h").where(held(F.col("h"))).collect()}
    assert set(range(0, 4000, 2)) <= passed and len(passed) < 2010
    assert spark.range(5).where(may_contain(keys.limit(0), "key")(F.col("id"))).count() == 0


def test_quality_measures_match_brute_force(spark):
    texts = odd_texts() + ["a b c d e f a b c d e g", "# $ | x\n# $ | x\ny"]
    for r in quality_rules.judge_quality(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert not (r.kept and r.base_failed)


def test_repeated_passages_stay_once(spark):
    shared = "\n".join(prose(s, 20) for s in (70, 71, 72, 73))
    texts = [f"start\n{shared}\nend", f"{prose(5)}\n{shared}", shared, None, "", "a\nb"]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert [got[i].text for i in (0, 1, 3, 4, 5)] == [texts[0], prose(5), None, "", "a\nb"]
    assert got[2].emptied and got[2].lines_removed == 4 and got[2].lang == "xx"


def test_white_space_around_lines_does_not_hide_a_repeated_passage(spark):
    lines = [prose(s, 20) for s in (70, 71, 72, 73)]
    copies = ["\r\n".join(lines), "\n".join("\t" + x for x in lines), "\n\u00a0\n".join(x + "\u3000" for x in lines)]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(spark, ["\n".join(lines), *copies])).collect()}
    assert [(got[i].lines_removed, got[i].emptied) for i in range(4)] == [(0, False)] + [(4, True)] * 3


def test_passage_removal_matches_brute_force(spark):
    rng = random.Random(4)
    texts = ["\n".join(rng.choice("abc") for _ in range(rng.randint(0, 9))) for _ in range(60)] + ["same\n" * 6, "a b\nc d\n" * 3]
    texts = list(dict.fromkeys(texts))
    first, cut = {}, defaultdict(set)
    for i, text in enumerate(texts):
        lines = [(at, line) for at, line in enumerate(text.split("\n")) if line]
        for run in zip(lines, lines[1:], lines[2:]):
            places = {at for at, _ in run}
            where, kept = first.setdefault(tuple(line for _, line in run), (i, places))
            if kept is not places:
                cut[i] |= places - (kept if where == i else set())
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert got == {i: "\n".join(x for at, x in enumerate(t.split("\n")) if at not in cut[i]) for i, t in enumerate(texts)}
    assert got[len(texts) - 2] == "same\nsame\nsame\n" and got[len(texts) - 1] == "a b\nc d\na b\n"


def test_packing_keeps_every_token_in_gapless_sequences(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = odd_texts() + [prose(s, 40 * s) for s in range(1, 30)]
    texts += ["a" + " " * 2_000_000 + "b", "\n" * 12_000 + "<|endoftext|>" + " \u3000" * 8_000]
    texts += ["one<|endoftext|>two", "<|endoftext|>", " <|endoftext|><|endoftext|>\n<|endoftext|"]
    rows = packing.pack_documents(table(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), size=512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for k, r in enumerate(sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) * 1.05 + 1


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(120, 8)).round(2).tolist()
    vectors[7] = vectors[8] = vectors[50]  # ties
    rows = list(enumerate(vectors)) + [(200, None), (250, [1.0, None]), (300, [float("nan")] * 8), (350, [float("inf")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk_search.exact_top_k(df, df.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(np.array(vectors) * 256).astype(int)
    expected = set()
    for q in (0, 50, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(120) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got} == expected


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "text " * 40
    rows = [(5, "https://a.b.example.com/x?y=1#z", page), (3, None, page), (9, "not a url", None), (11, "http://[bad", "short"), (12, "http://c.example.com/", "short"), (None, "http://a.b.example.com/x?y=1", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w")).write.parquet(str(tmp_path / "captures"))
    warc.build_index(spark.read.parquet(str(tmp_path / "captures")), str(tmp_path / "i")).write.parquet(str(tmp_path / "directory"))
    directory = spark.read.parquet(str(tmp_path / "directory"))
    got = {r.page_id: r for r in warc.read_archives(directory, str(tmp_path / "w")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("response", None), 11: ("response", None), 12: ("response", None), None: ("revisit", 3)}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {r.page_id for r in warc.look_up(directory, str(tmp_path / "w"), "http://a.b.example.com/x?y=1")} == {5, None}
    assert warc.look_up(directory, str(tmp_path / "w"), "http://absent.example.com/") == []


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in language_id.document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in held) > 0.95 * len(held)
    toxic = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id].toxic for r in toxic) > 0.9 * len(toxic)
    scored = [r for r in cotraining.document_quality_scores(spark, folder).collect() if r.doc_id in labels]
    assert sum(r.kept == labels[r.doc_id].quality for r in scored) > 0.9 * len(scored)


def test_rates_meet_targets(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    labelled = docs.withColumnRenamed("lang", "domain")
    rates, model, _ = mixing.document_rates(docs, labelled, {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})
    rows = rates.collect()
    totals = sum(np.array(r.membership) * r.tokens * r.rate for r in rows)
    share = dict(zip(model.domains, totals / totals.sum(), strict=True))
    assert share["en"] == pytest.approx(0.4, abs=0.01) and share["es"] == pytest.approx(0.2, abs=0.01)


def test_rates_lift_small_domains_to_their_targets(spark):
    cells = [(10_000_000, [32, 0, 0]), (10_000, [0, 32, 0]), (1_000, [0, 0, 32]), (3_000_000, [31, 1, 0]), (500, [4, 8, 20])]
    corpus = spark.createDataFrame(cells, "tokens long, membership array<int>")
    tokens, shares = np.array([c[0] for c in cells]), np.array([c[1] for c in cells]) / 32
    for weights in (None, [0.2, 0.3, 0.5]):
        steps = mixing.fit_rates(corpus, 3, weights)
        rates = {tuple(r.membership): r.rate for r in corpus.select("membership", mixing.rate(F.col("membership"), steps).alias("rate")).collect()}
        totals = (tokens * [rates[tuple(m)] for _, m in cells]) @ shares
        wanted = np.array(weights or np.sqrt(tokens @ shares))
        assert totals / totals.sum() == pytest.approx(wanted / wanted.sum(), rel=3e-3)


def test_targets_out_of_reach_are_an_error(spark):
    corpus = spark.createDataFrame([(100, [16, 16])], "tokens long, membership array<int>")
    with pytest.raises(ValueError, match="targets"):
        mixing.fit_rates(corpus, 2, [0.9, 0.1])


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        near_duplicates.near_duplicates(empty), quality_rules.judge_quality(empty), line_dedup.remove_repeated_passages(empty),
        packing.pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
        language_id.identify_languages(empty, language_id.fit_languages(empty)),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)),
        cotraining.score_quality(empty, cotraining.fit_quality(empty, labels)),
        mixing.mix_documents(empty, empty.withColumn("domain", empty.lang)),
        topk_search.exact_top_k(*[spark.createDataFrame([], "vec_id long, embedding array<double>")] * 2),
    ]
    assert [r.count() for r in results] == [0] * len(results)
