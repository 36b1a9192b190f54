"""Text operators against brute force or exact round trips, on rows made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialspark.llm import backoff_model, benchmark_overlap, common, compression_rules, host_boilerplate, piece_tokens
from trialspark.llm import quality_net, repeated_passages, repeated_strings, sharding
from trialspark.llm.common import FILTER_BITS, folded, lower_words

RNG = random.Random(4)
PROSE = [" ".join("".join(RNG.choices("abcdefghij", k=RNG.randrange(2, 9))) for _ in range(n)) + "." for n in (12, 40, 90, 90, 200, 400)]
#: Nulls, empty texts, exact copies, a repeated row, and a column whose name an operator uses itself.
ROWS = [(1, PROSE[0], 0), (2, PROSE[1], 0), (3, PROSE[1], 0), (3, PROSE[1], 0), (4, None, 0), (5, "", 0), (None, PROSE[2], 0),
        (6, PROSE[3] + "\n" + PROSE[4], 0), (7, PROSE[5] + " " + PROSE[4], 0), (8, PROSE[4], 0), (9, "É" * 450 + " 日本", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, size int")


@pytest.mark.parametrize("run", [
    sharding.balanced_shards, compression_rules.compression_quality, repeated_passages.remove_repeated_passages,
    repeated_strings.remove_repeated_strings, lambda d: backoff_model.score_texts(d.withColumn("held_out", F.lit(False))),
    lambda d: quality_net.score(d, quality_net.new_net()),
])
def test_every_row_has_a_result_and_empty_tables_work(docs, run):
    assert run(docs).count() == len(ROWS)
    assert run(docs.limit(0)).count() == 0


def test_shards_keep_copies_together_and_slots_gapless(spark):
    texts = ["x" * RNG.randrange(1, 400) for _ in range(600)]
    got = sharding.balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5).collect()
    shards = collections.defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert len({(texts[r.doc_id], r.shard) for r in got}) == len(set(texts))
    loads = [sum(r.size for r in rows) for rows in shards.values()]
    assert max(loads) - min(loads) <= 800
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_schedule_deals_like_one_group_at_a_time():
    heap = [(0.0, s) for s in range(3)]
    assert sum(sharding.deal(heap, 5, 1)) == 1
    assert sorted(sharding.deal(heap, 2, 100)) == [32, 34, 34]


def test_piece_ids_equal_the_librarys_and_decode():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        own = piece_tokens.PieceEncoder(file.read())
    texts = [t or "" for _, t, _ in ROWS] + ["  two  spaces ", "a" * 3000, "\n\t😀é", "the" * 900, " "]
    for text in texts:
        assert own.encode(text) == own.library.encode(text)
        assert own.decode(own.encode(text)) == text


def test_strings_found_elsewhere_go(docs):
    data = [(t or "").encode() for _, t, _ in ROWS]
    seen = collections.Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    expected = []
    for d in data:
        gone = {k for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for k in range(i, i + 400)}
        expected.append(bytes(b for k, b in enumerate(d) if k not in gone))
    got = repeated_strings.remove_repeated_strings(docs).collect()
    assert sorted(bytes(r.kept) for r in got) == sorted(expected)


def test_suffix_order():
    texts = [b"g" * 100 + bytes(RNG.choices(b"ab", k=RNG.choice((0, 5, 40)))) for _ in range(200)]
    assert [texts[i] for i in repeated_strings.suffix_order(texts, 100)] == sorted(texts)


def test_earliest_passage_stays(docs):
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got[6].text == ROWS[7][1] and not got[6].removed
    assert got[7].text.strip() == PROSE[5] and got[8].text == ""
    assert ROWS[8][1][slice(*got[7].removed[0])] == PROSE[4]


def test_passages_go_whole_wherever_they_start(spark):
    words = [f"w{k}" for k in range(200)]
    shared, end = " ".join(words[:60]), " ".join(words[60:79])
    rows = [(1, f"One begins {shared} and ends. {end}"), (2, f"Two (starts) \"{shared}\", then stops."), (3, f"Three has {end} only."),
            (4, f"{shared.upper()}-x " + "again " * 50), (5, " ".join(words[100:130]) + " - " + " ".join(words[100:130]))]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert [got[k].text for k in (1, 3)] == [rows[0][1], rows[2][1]]
    assert got[2].text == "Two (starts) then stops."
    assert got[4].text == "-x " + "again " * 20
    assert got[5].text.rstrip(" -") == " ".join(words[100:130])
    for k, text in rows:
        left = text
        for a, b in reversed(got[k].removed):
            left = left[:a] + left[b:]
        assert left == got[k].text


def test_benchmark_items_with_replaced_words_are_found(spark):
    item = PROSE[1].split()
    changed = [("other" if k % 5 == 4 else w) for k, w in enumerate(item)]
    rows = [(1, "before " + " ".join(changed) + " after"), (2, PROSE[2]), (3, None), (4, PROSE[1].upper())]
    found = benchmark_overlap.benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, PROSE[1]), (8, None)], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id, r.n_equal) for r in found} == {(1, 7, 32), (4, 7, 40)}


def test_items_of_every_length_are_found(spark):
    own = random.Random(8)
    items = [(n * 10 + k, " ".join(f"w{own.randrange(10**6)}" for _ in range(n))) for n in range(1, 31) for k in range(10)]
    exact = [(i, f"Some words before, {t.upper()}! And after.") for i, t in items] + [(-1, "nothing of it"), (-2, None), (-3, "")]
    changed = []
    for i, t in items:
        words = t.split()
        for k in own.sample(range(len(words)), len(words) // 4 if len(words) >= benchmark_overlap.SPAN else 1):
            words[k] = "other"
        changed.append((i, "before " + " ".join(words) + " after"))
    benchmark = spark.createDataFrame([*items, (0, ""), (1, None)], "item_id long, text string")
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_equal) for r in benchmark_overlap.benchmark_overlaps(frame(exact), benchmark).collect()}
    assert found == {(i, i, i // 10) for i, _ in items}
    sizes = collections.Counter(r.doc_id // 10 for r in benchmark_overlap.benchmark_overlaps(frame(changed), benchmark).collect())
    assert all((sizes[n] >= 9) if n >= benchmark_overlap.SPAN else not sizes[n] for n in range(1, 31)), sizes
    kept = benchmark_overlap.without_benchmark(frame(exact).withColumn("_leaked", F.lit(1)), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in exact if i < 10 * benchmark_overlap.SPAN}
    assert benchmark_overlap.benchmark_overlaps(frame(exact), benchmark.limit(0)).isEmpty()
    assert benchmark_overlap.benchmark_overlaps(frame([]), benchmark).isEmpty()


def test_base_score_equals_counts(docs):
    texts = [[*lower_words(t), None] for _, t, _ in ROWS]
    count = collections.Counter(w for t in texts for w in t)
    total = sum(count.values())
    expected = sorted(round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t), 6) for t in texts)
    got = backoff_model.score_texts(docs.withColumn("held_out", F.lit(False))).collect()
    assert sorted(round(r.base_score, 6) for r in got) == expected


def test_score_uses_the_pairs_of_rare_words(spark, monkeypatch):
    monkeypatch.setattr(backoff_model, "BLOCK_BYTES", 1 << 16)
    rows = [(k, "often " * 1000, False) for k in range(50)] + [(k, f"zorn quell {k}", False) for k in range(50, 53)]
    rows += [(60, "zorn quell zorn new quell", True), (61, None, True)]
    texts = [["\n", *t.split(), "\n"] for _, t, apart in rows if not apart]
    count = collections.Counter(w for t in texts for w in t[1:])
    pairs = {p: n for p, n in collections.Counter(p for t in texts for p in zip(t, t[1:])).items() if n >= 2}
    total = sum(count.values()) + len(count) + 1

    def log_probability(a: str, b: str) -> float:
        seen, kept = max(count[a], 1), sum(n - 0.75 for (first, _), n in pairs.items() if first == a)
        return math.log10((pairs.get((a, b), 0.75) - 0.75) / seen + (1 - kept / seen) * (count[b] + 1) / total)

    got = backoff_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5))
    expected = {k: sum(map(log_probability, ["\n", *(t or "").split()], [*(t or "").split(), "\n"])) for k, t, _ in rows}
    assert {r.doc_id: r.score for r in got.collect()} == pytest.approx(expected)


@pytest.mark.parametrize(("page", "text"), [
    ("<nav>menu</nav><article><h1>A</h1><p>b\n c<br>d<aside>no</aside></article><footer>no</footer>", "A\n\nb c d"),
    ("<article><p title=it's>First part don't go</p><p data-a='>'>x &lt; y</p></article>", "First part don't go\n\nx < y"),
    ("<article><p class=\"advert\">Buy <b>now</b><p>One<span class=sponsored>a<span>b</span>c</span> two</p></article>", "One two"),
    ("<article><ul class='share'><li><p>no<p>no</ul><p>yes <i id=x>it</i> is</p></article>", "yes it is"),
    ("<div><p>The main text is here.</p></div><article>A teaser</article>", "The main text is here.\n\nA teaser"),
    ("", ""), (None, ""), ("<p", ""), ("a<b", "a"),
])
def test_markup_of_one_page(spark, page, text):
    got = host_boilerplate.extract_main_text(spark.createDataFrame([(1, None, page)], "page_id long, url string, html string")).collect()
    assert [tuple(r) for r in got] == [(1, None, text)]


@pytest.mark.parametrize("parts", ["1", "8", "200"])
def test_pages_lose_what_their_whole_host_repeats(spark, parts):
    menu, notice = "Home News Sport Weather Radio Shop Help Contact", "we value what you read and how you read it here"
    rows, expected = [], []
    for k in range(60):
        said = f"<p>{notice}</p>" if k % 20 == 0 else ""
        rows.append((k, "http://a.example/x", f"<div><p>{menu}</p><p>Story {k} &amp; more{k}</p>{said}</div>", 0))
        expected.append((k, f"{k} & more{k}"))
    # Another host has the notice on two pages only, one of them copied often.
    rows += [(k, "http://b.example/", f"<p>{notice}</p><p>{min(k, 101)}</p>", 0) for k in range(100, 110)]
    expected += [(k, f"{notice}\n\n{min(k, 101)}") for k in range(100, 110)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int").repartition(int(parts))
        got = host_boilerplate.extract_main_text(pages).collect()
        assert host_boilerplate.extract_main_text(pages.limit(0)).collect() == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r.page_id, r.text) for r in got) == expected


def test_the_host_also_judges_pages_with_a_long_article(spark):
    notice = "we value what you read and how you read it here"
    rows = [(k, "http://a.example/x", f"<div>{notice}</div><div>{k} parts</div><article>{'long story ' * 20}{k}</article>") for k in range(5)]
    got = host_boilerplate.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    # Articles stay whole although their pages share most of the words.
    assert sorted((r.page_id, r.text) for r in got) == [(k, f"{k} parts\n\n{'long story ' * 20}{k}") for k in range(5)]


def test_quality_net_learns_a_visible_difference():
    good = [" ".join(RNG.choices(PROSE[5].split(), k=60)) for _ in range(120)]
    texts, labels = good + [t.replace(" ", "### ") for t in good], [1] * 120 + [0] * 120
    net = quality_net.fit(texts[::2], labels[::2])
    import numpy as np

    scores = quality_net.combine(net, np.array([quality_net.pooled(net, quality_net.padded(t))[0] for t in texts[1::2]]))[1]
    assert ((scores >= 0.5) == np.array(labels[1::2])).mean() > 0.95


@pytest.mark.parametrize("operator", [backoff_model, repeated_passages])
def test_each_block_has_a_file_of_its_own(spark, monkeypatch, operator):
    monkeypatch.setattr(operator, "BLOCK_BYTES", 1000)
    columns = ["id as doc_id", "false as held_out"] if operator is backoff_model else ["id as rest", "id as rank"]
    blocks = operator.blocks(spark.range(0, 50, 1, 1).selectExpr(*columns, "repeat('some words ', 20) as text"))
    assert blocks.count() == len(blocks.inputFiles()) > 5


def test_packed_numbers_take_little_room():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 63, 5000, np.int64))
    counts = rng.integers(0, 3, 5000).astype(float)
    assert len(common.pack_keys(keys)) < 7.2 * len(keys) and len(common.pack(counts)) < len(counts)
    assert (common.unpack_keys(common.pack_keys(keys)) == keys).all() and (common.unpack(common.pack(counts), float) == counts).all()
    assert len(common.unpack(common.pack(keys[:0]), np.int64)) == 0


def test_a_filter_of_few_ids_is_small_and_loses_none():
    places = np.random.default_rng(9).integers(0, FILTER_BITS, 3000)
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    np.bitwise_or.at(bitmap, places >> 5, np.uint32(1) << (places & 31).astype(np.uint32))
    small = folded(bitmap)
    at = places & (32 * len(small) - 1)
    assert (small[at >> 5] >> (at & 31).astype(np.uint32) & 1).all()
    assert small.nbytes < bitmap.nbytes / 50 and np.bitwise_count(small).sum() < 32 * len(small) / 100


def test_the_pipeline_sends_few_documents_to_python_at_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def largest():
        sizes = spark.range(0, 5000, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
        return max(r.n for r in sizes.collect())

    try:
        corpus_pipeline.in_small_batches(spark)
        assert largest() == corpus_pipeline.BATCH_ROWS
        spark.conf.set(name, 70)
        corpus_pipeline.in_small_batches(spark)
        assert largest() == 70
    finally:
        spark.conf.set(name, before)
