"""The text operators against brute-force versions, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventweave.llm import suffix_dedup
from eventweave.llm.decontamination import BenchmarkIndex, benchmark_leaks, closest_end
from eventweave.llm.exact_dedup import exact_duplicates
from eventweave.llm.language_id import learn_languages, predict_language, suffix_automaton
from eventweave.llm.near_dedup import bag_signatures, near_duplicates
from eventweave.llm.packing import WordTokenizer, pack_documents
from eventweave.llm.paragraph_dedup import repeated_passages
from eventweave.llm.sharding import shard_by_bytes
from eventweave.llm.similar import components, similar_links
from eventweave.llm.subword_lm import lattice_log_probability, score_texts
from eventweave.llm.suffix_dedup import remove_repeated_strings
from eventweave.llm.toxicity import learn_toxicity, toxic_words, toxicity_score
from eventweave.llm.working import WorkTables

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed: int, words: int, syllables: str = "an the re ing or is ed to st er on at") -> str:
    """Made-up text of random syllables, as input for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(words))


def test_exact_duplicates_match_brute_force(documents, odd_texts):
    texts = [*odd_texts, " a  b", " a b", "a b", "a\x0bb", "a b"]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(documents(texts)).collect()} == expected


def test_exact_duplicates_with_a_table_that_spills(documents, monkeypatch):
    from eventweave.llm import exact_dedup
    texts = [prose(i % 20, 30) for i in range(60)]
    groups = exact_dedup.text_groups(documents(texts), table_bytes=1500)
    assert sorted((r["keep_id"], r["group_size"]) for r in groups.collect()) == [(i, 3) for i in range(20)]


def test_suffix_automaton_reads_exactly_the_parts_of_its_text():
    codes = [random.Random(5).randrange(3) for _ in range(60)]
    moves = suffix_automaton(codes, 3)
    parts = {tuple(codes[a:b]) for a in range(60) for b in range(a, min(60, a + 5) + 1)}
    for number in range(3 ** 5):
        word = [number // 3 ** k % 3 for k in range(5)]
        state = 0
        for code in word:
            state = moves[state][code] if state >= 0 else -1
        assert (state >= 0) == (tuple(word) in parts)


def test_languages_of_held_out_rows(documents, odd_texts):
    other = "qua lle cion ado que mente ar"
    texts = [prose(i, 40) if i % 2 else prose(i, 40, other) for i in range(60)]
    docs = documents(texts + odd_texts, ["en" if i % 2 else "es" for i in range(60)] + [None] * len(odd_texts))
    model = learn_languages(docs.where("doc_id < 40"))
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", predict_language(F.col("text"), model).alias("p")).collect()}
    assert all(found[i]["lang"] == ("en" if i % 2 else "es") for i in range(40, 60))
    assert [found[60 + i]["lang"] for i in range(3)] == ["und"] * 3
    assert found[67]["known_letters"] == 0 and all(0 <= p["score"] <= 1 for p in found.values())
    nothing = learn_languages(docs.where("false"))
    assert docs.select(predict_language(F.col("text"), nothing)["lang"]).distinct().count() == 1
    assert docs.where("false").select(predict_language(F.col("text"), model)).isEmpty()


def test_languages_with_thousands_of_letters_stay_and_unlabelled_ones_go(spark, documents):
    def letters(first: int, count: int, step: int = 1) -> list[str]:
        return [chr(first + i * step) for i in range(count)]

    # Made-up texts: for each language words of one to three letters from its inventory, frequent ones first.
    inventories = {"zh": letters(0x4E00, 3000, 3), "ja": letters(0x3041, 80) + letters(0x4E01, 900, 9), "ko": letters(0xAC00, 1500, 7),
                   "en": "an the re ing or is ed to st er on at".split(), "ru": letters(0x430, 32), "es": "qua lle cion ado que mente".split()}
    texts, langs = [], []
    for lang, inventory in inventories.items():
        draw = random.Random(lang)
        words = ["".join(inventory[int(len(inventory) * draw.random() ** 3)] for _ in range(draw.randint(1, 3))) for _ in range(2000)]
        for i in range(60):
            size = draw.randint(50, 300)
            texts.append(" ".join(words[int(2000 * draw.random() ** 3)] for _ in range(size)))
            langs.append(None if lang in ("ru", "es") else lang if i % 3 else None)
    kept = corpus_pipeline.keep_known_languages(spark, documents(texts, langs), "")
    stay = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len([i for i in stay if i < 240]) >= 0.99 * 240 and not [i for i in stay if i >= 240]


def test_toxic_words_behind_disguises(spark, documents, odd_texts):
    insults = ["idiot", "stupid", "moron"]  # labels and insults are made up for the test
    texts = [prose(i, 40) + (f" {insults[i % 3]} {insults[(i + 1) % 3]} the" if i % 4 == 0 else "") for i in range(200)]
    rows = documents(texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = learn_toxicity(rows.where("doc_id < 160"))
    assert set(insults) == set(model.weights)
    for written in ("1d10t", "idi*t", "s t u p i d", "s.t.u.p.i.d", "mooooron", "MORON!!", "$tup1d",
                    "stuupid", "iddiott", "1d107", "m0r0n", "57up1d", "m" + 30 * "o" + "ron", "stuupid,"):
        assert toxic_words(f"the {written} is", model), written
    assert not toxic_words("10107 1,010 $100 the reed 10/10/1817 17:10", model)
    scored = {r[0]: r[1] for r in rows.select("doc_id", toxicity_score(F.col("text"), model)).collect()}
    assert all((scored[i] >= 0.7) == (i % 4 == 0) for i in range(160, 200))
    odd = documents(odd_texts).select(toxicity_score(F.col("text"), model).alias("s"))
    assert odd.where("s is null or s >= 0.7").isEmpty()


def test_toxic_words_are_learned_from_every_labelled_row(spark):
    # Made-up labels: one row in 2,000 is toxic, and its word is in no other.
    rows = spark.range(12_000).selectExpr("id as doc_id", "int(id % 2000 = 7) as toxic",
                                          "concat('plain text ', id, if(id % 2000 = 7, ' moron', '')) as text")
    assert set(learn_toxicity(rows.where("doc_id != 7")).weights) == {"moron"}
    assert not learn_toxicity(rows.where("doc_id > 2007")).weights


def test_lattice_sums_all_ways_to_cut_a_word():
    weights = {b" a": -1.0, b" ab": -2.0, b"b": -1.5, b"bc": -2.5, b"c": -1.0}
    def cuts(rest):
        if not rest:
            return 1.0
        return sum(np.exp(w) * cuts(rest[len(p):]) for p, w in weights.items() if rest.startswith(p)) + np.exp(-9) * cuts(rest[1:])
    assert lattice_log_probability(b"abc", weights, -9.0, 3) == pytest.approx(np.log(cuts(b" abc")))


@pytest.mark.parametrize("frequent", [0, 5, 100_000])
def test_text_scores_match_plain_counts(documents, odd_texts, frequent):
    texts = [*odd_texts, *(prose(i, 20) for i in range(20)), "THE The\x0cthe"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) + ["\n"] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    rows = score_texts(documents(texts), F.col("doc_id") % 3 != 0, PIECES, frequent_words=frequent).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert -np.inf < r["score"] < 0


def test_signatures_estimate_weighted_similarity():
    one, two = {i: 1 + i % 5 for i in range(300)}, {i: 1 + i % 3 for i in range(100, 400)}
    keys = sorted(one.keys() | two.keys())
    real = sum(min(one.get(k, 0), two.get(k, 0)) for k in keys) / sum(max(one.get(k, 0), two.get(k, 0)) for k in keys)
    bags = [(n, k, w) for n, bag in enumerate((one, two)) for k, w in bag.items()]
    owner, shingle, weight = (np.array(c) for c in zip(*bags))
    a, b = bag_signatures(owner, shingle.astype(np.uint64), weight, 2, 4096)
    assert (a == b).mean() == pytest.approx(real, abs=0.04)


def test_links_join_what_brute_force_joins():
    draw = random.Random(3)
    base = draw.sample(range(10_000), 40)
    sets = [np.array(sorted({*draw.sample(base, 40 - k % 9), *draw.sample(range(10_000, 20_000), k % 7)})) for k in range(120)]
    def classes(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == x) for x in group}
    similar = [(a, b) for a in range(120) for b in range(a) if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})]
    assert classes(similar_links(sets, 0.8)) == classes(similar)


def test_components_of_edges_that_change_when_computed_again(spark):
    def star(batches):
        for batch in batches:
            center = np.random.default_rng().integers(1000)
            yield pa.record_batch([pa.array(np.full(1000, center)), pa.array(np.arange(1000))], names=["a", "b"])

    edges = spark.range(0, 1, 1, 1).mapInArrow(star, "a long, b long")
    found = components(edges, WorkTables(spark, "components"), "star").groupBy("root").count().collect()
    assert [tuple(r) for r in found] == [(0, 1000)]


def test_near_duplicates(documents, odd_texts):
    texts = [prose(i, 200) for i in range(10)]
    copies = [" ".join([*t.split()[:190], "changed", *t.split()[191:]]) for t in texts[:5]]
    found = {r["doc_id"]: r for r in near_duplicates(documents(texts + copies + odd_texts)).collect()}
    assert [found[i]["class_id"] for i in range(15)] == [*range(10), *range(5)]
    assert len(found) == 15 + len(odd_texts) and found[19]["class_id"] == 18 and found[15]["class_size"] == 3


def test_benchmark_leaks(spark, documents, odd_texts):
    item, other = prose(900, 40), prose(901, 40)
    edited = item.replace("a", "o", 3)
    texts = [f"{prose(1, 50)} {item.upper()} {prose(2, 50)}", f"{prose(3, 33)}\n{edited}", prose(4, 100), *odd_texts]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "word")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_leaks(documents(texts), benchmark).collect()}
    assert set(found) == {(0, 7), (1, 7)}
    hit = found[0, 7]
    assert texts[0][hit["start"]:hit["start"] + hit["length"]].lower() == item and 0 < found[1, 7]["edits"] <= 3
    assert benchmark_leaks(documents(texts), benchmark.where("false")).isEmpty()


@pytest.mark.parametrize("share", [0.1, 0.2])
def test_edited_benchmark_items_are_found_as_by_brute_force(share):
    draw = random.Random(17)
    items = [(i, prose(700 + i, 14 + i % 30)) for i in range(60)]
    texts = []
    for _, item in items:  # passages with random edits, made up for the test
        signs = list(item)
        for at in draw.sample(range(len(signs)), int(share * len(signs))):
            signs[at] = draw.choice(["", draw.choice("abcdefgh "), signs[at] + draw.choice("abcdefgh ")])
        texts.append(f"{prose(draw.random(), 60)} {''.join(signs)} {prose(draw.random(), 30)}")
    near = {(n, i) for n, text in enumerate(texts) for i, item in items if closest_end(item, text)[0] <= 0.2 * len(item)}
    found = {(n, i) for n, i, *_ in BenchmarkIndex(items, 0.2).search(texts)}
    assert len(near) >= 60 and found <= near and len(found) >= 0.98 * len(near)


def test_closest_end_matches_the_distance_table():
    draw = random.Random(11)
    for _ in range(40):
        pattern, text = ("".join(draw.choices("abc", k=n)) for n in (draw.randint(1, 12), 30))
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for sign in text:
            last, row = row, [0]
            for i, p in enumerate(pattern, 1):
                row.append(min(last[i - 1] + (p != sign), last[i] + 1, row[-1] + 1))
            best = min(best, row[-1])
        assert closest_end(pattern, text)[0] == best


def test_repeated_passages(documents, odd_texts):
    shared = prose(500, 80)
    texts = [f"{prose(i, 60)} {shared} {prose(50 + i, 60)}" for i in range(4)] + [prose(i, 150) for i in range(200, 210)]
    found = repeated_passages(documents(texts + [t for t in odd_texts if t is None or len(t) < 100])).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2, 3} and {r["first_doc_id"] for r in found} == {0}
    assert {r["doc_id"] for r in found if r["removed_words"]} == {1, 2, 3}


def test_short_passages_in_the_middle_of_lines_are_covered(documents):
    """Against the planted truth: passages of 51 to 60 words, each in two documents of one line."""
    texts, planted = [], {}
    for k in range(300):
        shared = prose(10_000 + k, 51 + k % 10)
        for seed in (2 * k, 2 * k + 1):
            before = prose(20_000 + seed, 20 + seed % 37) + " "
            planted[len(texts)] = (len(before), len(before) + len(shared))
            texts.append(f"{before}{shared} {prose(30_000 + seed, 40)}")
    covered = dict.fromkeys(planted, 0)
    outside = 0
    for r in repeated_passages(documents(texts)).collect():
        first, last = planted[r["doc_id"]]
        both = max(0, min(last, r["start"] + r["length"]) - max(first, r["start"]))
        covered[r["doc_id"]] += both
        outside += r["length"] - both
    found = [i for i, n in covered.items() if n]
    assert len(found) >= 0.99 * len(planted)
    assert sum(covered.values()) >= 0.95 * sum(b - a for a, b in planted.values())
    assert outside <= 0.01 * sum(covered.values())


def test_passages_of_rows_without_an_id_are_left_out(documents):
    docs = documents([prose(1, 80)] * 3).selectExpr("nullif(doc_id, 1) as doc_id", "text", "'x' as class", "1 as run")
    found = repeated_passages(docs).collect()
    assert sorted((r["doc_id"], r["words"], r["removed_words"]) for r in found) == [(0, 80, 0), (2, 80, 80)]


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_strings_match_brute_force(documents, batches):
    shared, size = prose(600, 30), 50
    texts = [None, "", "short", shared, shared, f"{prose(1, 30)}{shared}{prose(2, 9)}", f"{shared[40:]}{shared[:120]}",
             "ab" * 90, prose(3, 60), prose(3, 30) + "é" + prose(3, 60)[100:]]
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[k:k + size] for t in raw for k in range(len(t) - size + 1))
    expected = set()
    for i, text in enumerate(raw):
        gone = [any(counts[text[k:k + size]] > 1 for k in range(max(0, p - size + 1), min(p, len(text) - size) + 1)) for p in range(len(text))]
        rest = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        expected.add((i, len(text), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    assert {tuple(r) for r in remove_repeated_strings(documents(texts), size=size, batches=batches).collect()} == expected


def test_indexes_of_earlier_batches_are_merged(documents, monkeypatch):
    merged, merge = [], suffix_dedup.SuffixIndexFamily._merge

    def watched(family):
        merge(family)
        merged.append([batches for batches, _, _ in family.levels])

    monkeypatch.setattr(suffix_dedup.SuffixIndexFamily, "_merge", watched)
    remove_repeated_strings(documents([prose(1, 90)] * 4)).collect()
    assert merged == [[1], [2], [2, 1]]


def test_shards_are_even_and_gapless(documents, odd_texts):
    texts = [prose(i, i % 50) for i in range(900)] + ["same text"] * 500 + odd_texts[:5]
    rows = shard_by_bytes(documents(texts), shards=8).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.1 * sizes.mean()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert shard_by_bytes(documents(texts).where("false")).isEmpty()


def test_equal_texts_share_a_shard_unless_they_overfill_a_range(documents):
    copies = [1 + i % 4 for i in range(700)]
    texts = [prose(i, 5 + i % 30) for i, n in enumerate(copies) for _ in range(n)] + ["a very common text"] * 3000
    rows = shard_by_bytes(documents(texts), shards=8).toPandas()
    rows["text"] = [texts[i] for i in rows["doc_id"]]
    shards = rows.groupby("text")["shard"].nunique()
    assert shards.pop("a very common text") > 1 and shards.max() == 1
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.1 * sizes.mean()


def test_packed_pieces_give_back_every_document(documents, odd_texts):
    import zlib
    texts = [*odd_texts, "ab\x1ccd", "a \x1d b\x1e\x1f\xa0c\x85d", *(prose(i, 10 * i) for i in range(60))]
    rows = pack_documents(documents(texts), TOKENIZER, capacity=256, open_sequences=4, merged_tasks=2).toPandas()
    tokenizer = WordTokenizer(TOKENIZER)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        text = texts[doc_id] or ""
        ids = np.array([*tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in zip(pieces["start"], pieces["length"], pieces["ids_crc32"]))
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 256
    assert rows["doc_id"].nunique() == len(texts)


def test_packing_ends_however_spark_numbers_the_partitions(spark, documents, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame
    deal = DataFrame.repartition
    turns = []
    monkeypatch.setattr(DataFrame, "repartition", lambda df, n, *keys: deal(df, 53 if keys else n, *keys))
    monkeypatch.setattr(WorkTables, "keep", lambda self, df, name, keep=WorkTables.keep: turns.append(name) or keep(self, df, name))
    texts = [prose(i, 20 + i % 90) for i in range(600)]
    rows = pack_documents(deal(documents(texts), 40), TOKENIZER, capacity=512, open_sequences=8, merged_tasks=8).toPandas()
    assert len(turns) == 3 and rows["doc_id"].nunique() == 600
    assert rows["length"].sum() > 0.9 * 512 * rows["sequence_id"].nunique()


def test_operators_on_an_empty_table(documents):
    empty = documents(["a"]).where("false")
    results = [exact_duplicates(empty), near_duplicates(empty), repeated_passages(empty), remove_repeated_strings(empty),
               pack_documents(empty, TOKENIZER), score_texts(empty, F.lit(True), PIECES)]
    assert all(r.isEmpty() for r in results)


def test_pipeline_keeps_clean_documents(spark, documents, scratch):
    item, texts = prose(900, 40), [prose(i, 120) for i in range(12)]
    near = texts[1].replace(texts[1].split()[60], "changed", 1)
    rows = [*texts, texts[0], near, f"{prose(70, 50)} {item} {prose(71, 50)}", None, "漢字"]
    documents(rows, ["en"] * 15 + [None] * 2).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(12))
