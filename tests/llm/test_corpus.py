"""Corpus operators against plain Python on small texts that the tests make up, with odd rows among them."""

from __future__ import annotations

import glob
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm import chat_format, decontaminate, packing, repeated_passages, secrets, sharding, similar_documents, text_quality, toxicity, url_filter
from tiffin.llm.components import connected_components
from tiffin.llm.tokens import default_tokenizer
from tiffin.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n ", "a b", "A B", "don't  stop\n\n now ", "é ’s 日本　語 🙂🙂", "<|endoftext|> x", "z" * 3000, "one two three four five six " * 400]


def table(spark, texts):
    """The texts with ids from 0, and columns that other steps use as names."""
    rows = [(n, t, "en" if n % 3 else None, "x") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string")


def collected(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def made_up_texts(seed, count=120):
    rnd = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(200)]
    texts = list(ODD)
    while len(texts) < count:
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([4, 9, 60, 300]))]
        for _ in range(rnd.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rnd.randint(0, len(copy) // 50 + 1)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append("a line that very many of the texts share with others " * (len(texts) % 2) + " ".join(copy))
    return texts


def test_packing_round_trip(spark):
    texts = ODD + made_up_texts(1)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    packed = packing.pack(packing.written_pieces(packing.token_pieces(table(spark, texts), default_tokenizer()))).collect()
    ids = {n: [] for n in range(len(texts))}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id]) and row.length <= 1024
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert all(ids[n] == tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for n, t in enumerate(texts))
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 1024 and len(ends) <= -(-sum(ends.values()) // 1024) + 1


@pytest.mark.parametrize("rooms", [None, (5, 600)])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, rooms):
    if rooms:  # so small that groups are compared in parts
        monkeypatch.setattr(similar_documents, "SHARD_DOCUMENTS", rooms[0])
        monkeypatch.setattr(similar_documents, "FAMILY_SHINGLES", rooms[1])
    texts = made_up_texts(2)

    def shingles(text):
        found = WORD.findall((text or "").lower())
        return {tuple(found[n : n + 5]) for n in range(len(found) - 4)} or ({tuple(found)} if found else set())

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = collected(similar_documents.similar_groups(table(spark, texts)))
    assert [(found[n].n_shingles, found[n].component_id) for n in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_large_groups_are_compared_in_bounded_tiles(spark):
    sizes = []

    def compare(tiles):  # all but the last three documents are alike, and those are like number 7 only
        held = {}
        for row in tiles.collect():
            held.setdefault(row.tile, []).append(row.doc_id)
        sizes.append([len(ids) for ids in held.values()])
        alike = lambda a, b: max(a, b) < 997 or min(a, b) == 7
        links = [(a, b) for ids in held.values() for n, a in enumerate(ids) for b in ids[:n] if alike(a, b)]
        return spark.createDataFrame(links, "a long, b long")

    def written(rows):
        path = fresh_dir(spark, "test-tiles") + "/rows"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    members = spark.range(1000).selectExpr("0L AS family", "id AS doc_id", "1L AS weight", "20L AS parts")
    links = similar_documents.links_by_tiles(members, 50, compare, written)
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert max(map(max, sizes)) <= 100 and sum(map(sum, sizes)) < 2500


def test_repeated_passages_equal_plain_search(spark):
    rnd = random.Random(3)
    passages = ["".join(rnd.choice("abcé \n") for _ in range(n)) for n in (49, 50, 51, 90, 300)] + ["ab " * 40, "\0" * 70]
    texts = ODD + ["".join(rnd.choice(passages)[rnd.randint(0, 9) :] for _ in range(rnd.randint(1, 4))) for _ in range(80)]
    seen, expected = {}, {}
    for n, text in enumerate(texts):
        raw = (text or "").encode()
        gone = set()
        for at in range(len(raw) - 49):
            if seen.setdefault(raw[at : at + 50], n) < n:
                gone.update(range(at, at + 50))
        expected[n] = bytes(b for at, b in enumerate(raw) if at not in gone)
    found = collected(repeated_passages.without_repeats(table(spark, texts), block_bytes=5000))
    assert {n: bytes(row.kept) for n, row in found.items()} == expected


def test_secrets_are_found_once_and_masked(spark):
    # Made-up credentials for this test.
    texts = ["é token = 'abcdef123' end", None, "é token = 'abcdef123' end", "secret=abc token:abcdef", "AKIA" + "Z" * 16 + " " + "0a" * 12, "plain"]
    ledger = fresh_dir(spark, "test-ledger")
    versions = table(spark, texts).select(F.col("doc_id").alias("path"), "text")
    found = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_versions(versions, ledger).collect()}
    assert found == {0: [("assign", 2, 20)], 1: [], 2: [("assign", 2, 20)], 3: [("assign", 11, 23)], 4: [("access", 0, 20), ("hex", 21, 45)], 5: []}
    searched = spark.read.parquet(ledger).count()
    assert searched == 5
    secrets.scan_versions(versions, ledger).collect()
    assert spark.read.parquet(ledger).count() == searched
    masked = collected(secrets.mask_secrets(table(spark, texts), ledger))
    assert masked[0].text == "é [secret]' end" and masked[4].text == "[secret] [secret]" and masked[1].text is None


def test_reordered_benchmark_items_are_found(spark):
    words = [f"q{n}" for n in range(40)]
    items = spark.createDataFrame([(0, " ".join(words)), (1, None), (2, "two words"), (3, "")], "item_id long, text string")
    reordered = "intro " + " ".join(words[20:]).upper() + " and then " + ", ".join(words[:20])
    texts = [reordered, " ".join(words[:12]) + " something else", None, "", "only two words here", " Two, words!"]
    found = decontaminate.benchmark_matches(table(spark, texts), items, block_words=3)
    assert sorted((r.doc_id, r.item_id, r.covered_words, r.tiles) for r in found.collect()) == [(0, 0, 40, 2), (5, 2, 2, 1)]
    assert set(collected(decontaminate.without_benchmark(table(spark, texts), items))) == {1, 2, 3, 4}


def test_benchmark_tiles_equal_a_plain_search(spark):
    rnd = random.Random(8)
    make = lambda most: [rnd.choice("abcd") for _ in range(rnd.randint(5, most))]  # so few words that matches overlap
    items, texts = [make(20) for _ in range(6)], [make(40) for _ in range(60)]

    def covered(text, item):
        free_text, free_item, total = [True] * len(text), [True] * len(item), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(text)):
                for j in range(len(item)):
                    n = 0
                    while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and free_text[i + n] and free_item[j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < decontaminate.MIN_WORDS:
                return total
            free_text[i : i + n] = free_item[j : j + n] = [False] * n
            total += n

    expected = {(d, n, covered(text, item)) for d, text in enumerate(texts) for n, item in enumerate(items)}
    expected = {(d, n, c) for d, n, c in expected if c and c >= 0.5 * len(items[n])}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.benchmark_matches(table(spark, [" ".join(text) for text in texts]), benchmark)
    assert {(r.doc_id, r.item_id, r.covered_words) for r in found.collect()} == expected and len(expected) > 5
    assert decontaminate.benchmark_matches(table(spark, ["a b"]).limit(0), benchmark).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up chat turns, some with control strings of templates.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>", r"<\|x|> <\\/s>", None, " lead and trail \n", "🙂é"]
    turns = [(1, n, role, t) for n, (role, t) in enumerate(zip(["user", "assistant", "assistant", None, "assistant", "assistant"], texts))]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    example = chat_format.format_conversations(rows, default_tokenizer()).first()
    assert chat_format.read_turns(example.text) == [(role or "", t or "") for _, _, role, t in turns]
    with open(default_tokenizer(), encoding="utf-8") as file:
        tokenizer = chat_format.chat_tokenizer(file.read())
    said = "".join(t or "" for _, _, role, t in turns if role == "assistant")
    assert chat_format.read_loss_text(tokenizer, example.input_ids, example.loss_mask) == said


def test_toxic_words_with_inserted_characters():
    rnd = random.Random(4)
    # Made-up sentences; "zorgblat" plays the insult.
    clean = [" ".join("".join(rnd.choice("aeiounrst") for _ in range(rnd.randint(2, 8))) for _ in range(30)) for _ in range(400)]
    label = [int(n % 4 == 0) for n in range(400)]
    model = toxicity.fit_toxicity([t + " zorgblat" * y for t, y in zip(clean, label)], label)
    score = lambda text: float(np.concatenate([model.scores(part) for part in toxicity.plain_letters(toxicity.pa.array([text]))])[0])
    assert min(score(clean[1] + " zorgblat"), score(clean[1] + " zor-gbl.at"), score(clean[1] + " zorgbblat")) > 0.5
    assert max(score(clean[2]), score("")) < 0.5


def test_quality_counts(spark):
    texts = ODD + ["a b\n\na b\n a b\nc # d|e"] + made_up_texts(5, 60)
    found = collected(text_quality.judge_quality(table(spark, texts)))
    for n, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(windows) < 3000 else None
        row = found[n]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert repeated is None or row.n_repeat_words == len(repeated)


def test_shuffled_words_are_unusual_in_any_script(spark):
    rnd = random.Random(7)
    texts = []
    for letters in ("abcdefgh", "абвгдежз"):  # made-up languages, in which two words can follow each word
        vocabulary = ["".join(rnd.choice(letters) for _ in range(6)) for _ in range(300)]
        for _ in range(150):
            at, said = rnd.randrange(300), []
            for _ in range(120):
                said.append(vocabulary[at])
                at = (7 * at + rnd.choice([1, 5])) % 300
            texts.append(" ".join(said))
        texts.append(" ".join(rnd.sample(said, len(said))))
    rows = spark.createDataFrame([(n, t, "one" if n < 151 else "two") for n, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = collected(text_quality.judge_quality(rows))
    for start in (0, 151):
        assert found[start + 150].perplexity > 3 * max(found[n].perplexity for n in range(start, start + 150))


def test_junk_is_rejected_and_copies_are_kept(spark):
    rnd = random.Random(8)
    vocabulary = [f"w{n}" for n in range(3000)]
    weights = [1 / (n + 3) for n in range(3000)]
    texts = [" ".join(rnd.choices(vocabulary, weights, k=150)) for _ in range(400)]
    copies = [texts[0] + f" end{n}" for n in range(20)]
    # Made-up junk: signs after every word, and signs between the words.
    junk = [" ".join(w + rnd.choice(["###", "$$$", "%%%"]) for w in t.split()) for t in texts[:8]] + [" | ".join(t.split()) for t in texts[8:16]]
    found = collected(text_quality.judge_quality(table(spark, texts + copies + junk).withColumn("lang", F.lit("en"))))
    assert not any(found[n].kept for n in range(420, 436))
    assert all(found[n].kept for n in range(400, 420)) and sum(found[n].kept for n in range(400)) >= 396


def plain_surprises(texts):
    """The Kneser-Ney model of word pairs in plain Python, for (lang, text) rows; each half of the texts judges the other."""
    arrays = text_quality.pa.array([t for _, t in texts], "string"), text_quality.pa.array([lang or "" for lang, _ in texts])
    half = [int(k & np.uint64(1)) for part in text_quality.slices(arrays[0]) for k in text_quality.text_keys(part, text_quality.language_hashes(arrays[1]))]
    chains = [[*w, None] if (w := WORD.findall(t or "")) else [] for _, t in texts]
    result = []
    for (lang, _), chain, own in zip(texts, chains, half):
        found = [Counter(p for (other, _), c, h in zip(texts, chains, half) if other == lang and h == k for p in zip(c, c[1:])) for k in (0, 1)]
        times = found[1 - own]
        if not chain or not times:
            result.append(None)
            continue
        once, twice, thrice, four = (max(1, sum(n == k for n in times.values())) for k in range(1, 5))
        share = once / (once + 2 * twice)
        off = [min(max(x, 0.1), high) for x, high in ((1 - 2 * share * twice / once, 0.9), (2 - 3 * share * thrice / twice, 1.8), (3 - 4 * share * four / thrice, 2.7))]
        kinds, total, left = Counter(b for _, b in times), Counter(), Counter()
        for (a, _), n in times.items():
            total[a] += n
            left[a] += off[min(n, 3) - 1]
        word = lambda w: (max(kinds[w] - 0.75, 0) + 0.75 * len(kinds) / (len(kinds) + 1)) / len(times)
        chance = sum(math.log(word(w) * (left[w] / total[w] if total[w] else 1)) for w in chain)
        chance += sum(math.log1p((times[a, b] - off[min(times[a, b], 3) - 1]) / (left[a] * word(b))) for a, b in zip(chain, chain[1:]) if times[a, b])
        result.append(-chance / len(chain))
    return result


@pytest.mark.parametrize("sizes", [(1 << 20, 1 << 20), (3000, 5000)])
def test_surprise_equals_a_plain_model(spark, sizes):
    texts = [(["en", "de", None][n % 3], t) for n, t in enumerate(made_up_texts(9, 90) + ODD)]
    rows = spark.createDataFrame([(n, *row) for n, row in enumerate(texts)], "doc_id long, lang string, text string").repartition(3)
    found = collected(text_quality.measure(rows, *sizes))
    assert [found[n].surprise for n in range(len(texts))] == [x if x is None else pytest.approx(x, rel=1e-9) for x in plain_surprises(texts)]


def test_word_pairs_are_counted_in_little_space(spark):
    rnd = random.Random(10)
    texts = [" ".join(f"{rnd.randrange(3000):04d}" for _ in range(1000)) for _ in range(400)]
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    used = lambda: sum(os.path.getsize(f) for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*"))
    before = used()
    assert text_quality.measure(table(spark, texts)).count() == 400
    assert used() - before < 1.5 * sum(map(len, texts))


def test_a_block_of_texts_takes_little_memory():
    numbers = np.random.default_rng(11).zipf(1.3, 1 << 20) % 100_000
    texts = [" ".join(map(str, part)) for part in numbers.reshape(-1, 512).tolist()]
    rows = text_quality.pa.table({"text": texts, "lang": ["en"] * len(texts)})
    tracemalloc.start()
    block = text_quality.chains(rows)
    pairs = sum(text_quality.pair_counts(block, found)[0].sum() for found in block.pairs(12))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == numbers.size  # the last word of a text is followed by its end
    assert peak < 60 * numbers.size


def test_one_python_worker_reads_a_block_and_its_answers(spark):
    found = text_quality.measure(table(spark, made_up_texts(12)))
    # Rows of an RDD would have been handed from one Python worker to the next.
    assert found._jdf.queryExecution().optimizedPlan().nodeName() == "FlatMapGroupsInArrow"


def test_clean_up_setting_is_put_back(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    for before in (None, "false"):
        if before:
            spark.conf.set(key, before)
        text_quality.measure(table(spark, ["a b"]))
        assert spark.conf.get(key, None) == before
    spark.conf.unset(key)


def test_shards_are_whole_and_stable(spark):
    texts = ODD + made_up_texts(6)
    written = sharding.write_shards(table(spark, texts), fresh_dir(spark, "test-shards"), shards=5, bucket_bytes=2000).collect()
    assert sorted((r.doc_id, r.text or "") for r in written) == [(n, t or "") for n, t in enumerate(texts)]
    for shard in range(5):
        slots = sorted(r.slot for r in written if r.shard == shard)
        assert slots == list(range(len(slots)))
    grown = spark.range(500).select(sharding.shard_of(F.col("id"), 5).alias("a"), sharding.shard_of(F.col("id"), 6).alias("b")).collect()
    assert all(r.b in (r.a, 5) for r in grown) and any(r.b == 5 for r in grown)


def test_urls_take_verdicts_from_rules_then_aliases(spark):
    urls = ["http://A.net/es/1", "https://x.org/p?utm_source=f", "http://www.x.org/p", "https://y.org/q", None, "nothing", "http://b.com/#t"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    links = spark.createDataFrame([("http://A.net/es/1", "https://x.org/p?utm_source=f"), ("https://x.org/p?utm_source=f", "http://www.x.org/p"), ("https://y.org/q", "http://b.com/#t"), ("https://y.org/q", "http://A.net/es/1"), ("http://k", None)], "a string, b string")
    found = collected(url_filter.judge_urls(pages.filter("page_id NOT IN (3, 6)"), links.filter("a <> 'https://y.org/q'")), "page_id")
    assert [found[n].verdict for n in (0, 1, 2, 4, 5)] == ["block", "block", "block", "allow", "allow"] and found[0].rule == "net/es/" and found[0].host == "a.net"
    found = collected(url_filter.judge_urls(pages, links), "page_id")  # an allowed alias outweighs a blocked one
    assert [found[n].verdict for n in (0, 1, 3, 6)] == ["block", "allow", "allow", "allow"]


def verdicts_of_pages(spark, pages):
    rows = spark.createDataFrame([(n, *page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    found = collected(url_filter.judge_urls(rows.select("page_id", "url"), url_filter.page_links(rows)), "page_id")
    return [found[n].verdict for n in range(len(pages))]


def test_targets_of_links_are_judged_and_inner_urls_are_not(spark):
    pages = [
        ("https://a.org/moved", '<meta http-equiv="refresh" content="0; url=https://x.net/es/1">'),  # the target isn't among the pages
        ("https://a.org/copy", '<link rel="canonical" href="https://x.net/fr/">'),
        ("https://a.org/login?next=https://x.net/es/", None),
        ("https://a.org/fine", '<link rel="canonical" href="https://b.org/login?next=https://x.net/es/">'),
    ]
    assert verdicts_of_pages(spark, pages) == ["block", "block", "allow", "allow"]


def test_links_are_resolved_against_their_page(spark):
    page = "http://a.org/b/c/d?q=//#f"
    expected = {
        "//g.net/x": "http://g.net/x", "/g": "http://a.org/g", "g.html": "http://a.org/b/c/g.html", "../g": "http://a.org/b/g", "./": "http://a.org/b/c/", "../../../g/..?y=/../": "http://a.org/?y=/../",
        "?id=1": "http://a.org/b/c/d?id=1", "#s": "http://a.org/b/c/d?q=//#s", "login?next=https://x.net/": "http://a.org/b/c/login?next=https://x.net/", "HTTPS://h.org/./i": "HTTPS://h.org/i", "mailto:x@y.org": None, "": None,
    }
    links = spark.createDataFrame([(link, page) for link in expected], "link string, page string")
    assert {r.link: r.full for r in links.select("link", url_filter.resolved(F.col("link"), F.col("page")).alias("full")).collect()} == expected
    pages = [
        ("https://a.org/1", '<link rel="canonical" href="//x.net/es/1">'),
        ("https://x.net/es/2", '<link rel="canonical" href="../two">'),
        ("https://x.net/two", None),
        ("https://a.org/3", '<base href="//x.net/fr/"><meta http-equiv="refresh" content="0; url=page.html">'),
        ("https://a.org", '<link rel="canonical" href="page.html">'),
    ]
    assert verdicts_of_pages(spark, pages) == ["block", "block", "block", "block", "allow"]


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).union(spark.createDataFrame([(99, 99), (5, 5), (None, 1)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {n: 0 for n in range(61)} | {99: 99}


def test_secrets_without_an_id_are_masked(spark):
    # Made up for the test: no such credential exists.
    text = "the password = hunter2hunter2 is old"
    rows = spark.createDataFrame([(None, text), (None, text), (7, text), (None, None), (7, "clean")], "doc_id long, text string")
    hidden = [r.text for r in secrets.mask_secrets(rows, fresh_dir(spark, "test-ledger")).collect()]
    assert sorted(hidden, key=str) == sorted(["the [secret] is old"] * 3 + [None, "clean"], key=str)


@pytest.mark.parametrize("run", [
    lambda d: packing.pack(packing.written_pieces(packing.token_pieces(d, default_tokenizer()))),
    similar_documents.similar_groups,
    repeated_passages.without_repeats,
    text_quality.judge_quality,
    lambda d: sharding.write_shards(d, fresh_dir(d.sparkSession, "test-shards")),
    lambda d: secrets.mask_secrets(d, fresh_dir(d.sparkSession, "test-ledger")),
    lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity([], [])),
])
def test_empty_tables(spark, run):
    assert run(table(spark, ODD).limit(0)).collect() == []
