"""The text operators on small tables made up here, compared with plain versions, and on odd rows."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeflow.llm import decontamination, html_text, language_model, mixing, neighbours, pii, quality, reply_trees, simhash, token_scan
from storeflow.llm.queries import conversation_digests

WORDS = [a + b for a in "ka lo mi nu re so ta vi".split() for b in "ban del fim gor hus jat".split()]
SCHEMA = "doc_id long, text string, source string, key string, row int, size string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Invented words."""
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Null ids, texts and sources, empty, white and very long texts, repeated rows and ids; columns named like an operator's own."""
    rows = [(i, prose(i, 5 + i % 60), f"s{i % 3}") for i in range(60)]
    rows += [(60, None, "s0"), (61, "", None), (62, " \n\t", "s1"), (None, prose(1, 40), None), (63, prose(9, 30_000), "s2")]
    rows += [rows[3], rows[3], (4, "another text under the same id", "s0")]
    return [(*r, "k", 1, "x", 5) for r in rows]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(odd, none):
    plan = mixing.mixing_plan(odd, mixing.cycled_weights(3, 1, 2))
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, plan.collect()))
    assert sum(r["rows"] for r in rows) == odd.count()
    total = sum(r["rows"] * r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(min(1.5 * total, 2 * total))
    for source, (target, size) in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert target <= 2 * size and all(r["copies"] in (0, 1, 2) for r in own)
        assert abs(sum((r["copies"] * r["rows"] + r["more"]) * r["size"] for r in own) - target) <= max(r["size"] for r in own)
    mixed = mixing.mixed_documents(odd, mixing.cycled_weights(3, 1, 2))
    assert mixed.columns == odd.columns and mixed.count() == sum(r["copies"] * r["rows"] + r["more"] for r in rows)
    assert mixing.mixing_plan(none, mixing.cycled_weights(1)).count() == 0


def test_a_row_repeated_very_often_keeps_its_source_on_target(spark):
    rows = [(i, prose(i, 20 + i % 9), "ab"[i % 2]) for i in range(200)] + [(7, prose(500, 50), None)] * 900 + [(1000, prose(501, 30), "a")] * 900
    docs = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, source string, n int").repartition(7)
    plan = mixing.mixing_plan(docs, mixing.cycled_weights(3, 1, 2)).collect()
    targets = {r["source"]: r["target"] for r in plan}
    mixed = mixing.mixed_documents(docs, mixing.cycled_weights(3, 1, 2)).collect()
    for source, target in targets.items():
        assert abs(sum(len(r["text"].split()) for r in mixed if r["source"] == source) - target) <= 50
    times = Counter(r["n"] for r in mixed)
    assert max(times.values()) <= 2
    # repeats differ by one copy at most, so none of a row taken more than once is left out
    assert {times[n] for n in range(200, 1100)} == {1, 2} or min(times[n] for n in range(200, 1100)) == max(times[n] for n in range(200, 1100))


def test_full_sources_leave_the_rest_to_others(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 100, 2.0)], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources, 315.0, 2).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 295 / 3, "c": 590 / 3})


#: Made-up identifiers, plain and disguised, and texts that only look like some.
PERSONAL = [
    ("mail jo.e@ex-a.org, now", [("email", "jo.e@ex-a.org", False)]),
    ("a@b@c.de x@y", [("email", "b@c.de", False)]),
    ("at 10.0.0.256 or 10.0.0.25.1", [("ip", "10.0.0.25", False)]),
    ("4111 1111 1111 1111 4111 1111 1111 1112", []),
    ("card 4111-1111-1111-1111!", [("card", "4111-1111-1111-1111", False)]),
    ("call +49 (30) 1234567.", [("phone", "+49 (30) 1234567", False)]),
    ("jo (at) example (dot) com", [("email", "jo (at) example (dot) com", True)]),
    ("jo at example dot com", [("email", "jo at example dot com", True)]),
    ("jо@exаmple.com", [("email", "jо@exаmple.com", True)]),
    ("plus four nine three oh one", []),
    ("plus four nine three zero one two three four", [("phone", "plus four nine three zero one two three four", True)]),
    ("host one zero dot one dot two dot three", [("ip", "one zero dot one dot two dot three", True)]),
    ("jo at example\ndot com", [("email", "jo at example\ndot com", True)]),
    ("jo at example\tdot\tcom", [("email", "jo at example\tdot\tcom", True)]),
    ("host 192 dot 168 dot one dot one", [("ip", "192 dot 168 dot one dot one", True)]),
    ("room 12, one zero dot one dot two dot three", [("ip", "one zero dot one dot two dot three", True)]),
    ("meet at noon. One two three dots.", []),
    ("Read more about us at example dot com", []),
    ("jo" + " " * 40 + "[at]\n\n\n\n\n\n\n\n\n\n\n\nexample (dot) com", [("email", "jo" + " " * 40 + "[at]\n\n\n\n\n\n\n\n\n\n\n\nexample (dot) com", True)]),
    ("10." + "0" * 5000 + ".0.1", [("ip", "10." + "0" * 5000 + ".0.1", False)]),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize(("text", "found"), PERSONAL)
def test_personal_spans(text, found):
    assert [(k, (text or "")[a:b], d) for k, a, b, d in pii.personal_spans(text)] == found


def test_plain_spans_equal_the_patterns():
    chance = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(chance.choice("a1.2@- ") for _ in range(40))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in pii.plain_spans(text) if s[0] in ("email", "ip")] == want


def test_redaction_keeps_rows(odd, none):
    assert pii.redacted("x a@b.de y jo at example dot com") == "x [EMAIL] y [EMAIL]"
    out = pii.redact(odd)
    assert out.columns == odd.columns and out.count() == odd.count() and pii.redact(none).count() == 0
    assert pii.with_personal_data(odd, "found").where("size(found) > 0").count() == 0


def test_quality_learns_and_generalises(spark, odd, none):
    def text(i: int) -> str:
        return prose(i, 80) if i % 2 else " | ".join(prose(i, 40).upper().split()) + "!!"

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    rows = quality.with_quality(docs.where(quality.held_out()), model, "score").collect()
    assert len(rows) > 80 and all((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in rows)
    scored = quality.with_quality(odd, model, "score")
    assert scored.where("score between 0 and 1").count() == odd.count()
    untrained = quality.train(none, labels)
    assert quality.with_quality(none, untrained, "score").count() == 0


def test_pairs_explain_what_single_measures_cannot():
    x = np.random.default_rng(1).random((2000, len(quality.FEATURES)))
    good = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    right = (quality.fit(x[:1500], good[:1500]).score(x[1500:]) > 0.5) == good[1500:]
    assert right.mean() > 0.85


def test_leaks_survive_replaced_words(spark, odd, none):
    items = [(k, prose(1000 + k, 20 + k)) for k in range(5)] + [(5, None), (6, "too short"), (None, prose(77, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[2][1].split()
    changed[7] = changed[15] = "other"
    texts = {0: prose(1, 50) + " " + items[0][1].upper() + "! " + prose(2, 50), 1: " ".join(changed), 2: prose(5, 300), 3: " ".join(items[3][1].split()[:6])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.leaked_passages(docs.union(docs), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 2)]
    assert {r["points"] for r in found} == {20, 20 - 2 * 2}
    assert decontamination.leaked_passages(odd, benchmark).count() == 0
    assert decontamination.leaked_passages(none, benchmark).count() == decontamination.leaked_passages(odd, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd, none):
    chance, rows = random.Random(4), []
    for i in range(300):
        words = prose(i % 60, 200).split()
        for _ in range(chance.randrange(3)):
            words[chance.randrange(200)] = "new"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd.where("doc_id >= 60").select(F.col("doc_id") + 1000, "text"))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    assert prints[1060] == prints[1061] == prints[1062] == 0
    root = {i: i for i in prints}
    for _ in range(20):
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r["component_id"] for i, r in got.items()} == root and len(set(root.values())) < 250
    kept = simhash.one_per_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))
    once = simhash.one_per_group(odd)
    assert once.columns == odd.columns and once.where("doc_id = 3").count() == 1
    assert once.where("doc_id = 4").count() == 2  # different texts under one id
    assert simhash.near_duplicates(none).count() == 0


def test_large_buckets_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    prints = spark.createDataFrame([(i, i) for i in range(64)], "print long, id long")
    links = simhash.near_links(prints, 1).collect()
    seen = {0}
    for _ in range(64):
        seen |= {x for r in links if {r["a"], r["b"]} & seen for x in (r["a"], r["b"])}
    assert seen == set(range(64))


def test_word_frequency_score(odd, none):
    held = F.col("doc_id") % 4 == 1
    got = language_model.score_texts(odd, held, common_words=5).collect()
    texts = [((r[1] or "").lower().split() + [""], r[0] is not None and r[0] % 4 == 1) for r in odd_rows()]
    counts = Counter(w for words, out in texts if not out for w in words)
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = sorted((len(t), sum(counts[w] > 0 for w in t), round(float(sum(np.log10((counts[w] + 0.5) / whole) for w in t)), 6)) for t, _ in texts)
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == want
    assert all(r["score"] < 0 and r["train_tokens"] == sum(counts.values()) for r in got)
    assert language_model.score_texts(none, held).count() == 0


def plain_byte_scores(train: list[bytes], texts: list[bytes]) -> list[float]:
    """Prediction by partial matching, byte by byte, with all contexts; none reaches across an edge."""
    follow = defaultdict(Counter)

    def steps(text):
        joined = b"\0" + text + b"\0"
        for i in range(1, len(joined)):
            yield [joined[j:i] for j in range(max(joined.rfind(b"\0", 0, i), i - 6), i + 1)], joined[i]

    for text in train:
        for contexts, byte in steps(text):
            for context in contexts:
                follow[context][byte] += 1
    out = []
    for text in texts:
        score = 0.0
        for contexts, byte in steps(text):
            known = set()
            for context in contexts:
                counts = {b: n for b, n in follow[context].items() if b not in known}
                whole = sum(counts.values()) + len(counts)
                if byte in counts:
                    score += np.log10(counts[byte] / whole)
                    break
                score += np.log10(len(counts) / whole) if counts else 0
                known |= set(counts)
            else:
                score -= np.log10(256 - len(known))
        out.append(score)
    return out


def test_byte_model_knows_every_context(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PIECE", 2000)
    monkeypatch.setattr(language_model, "BLOCK", 6000)
    texts = [prose(i, 40) for i in range(120)] + ["", "Grüße, 数据!", "zq" * 9, "a\0b"]
    texts += [f"{i} {i * i} rare words of one text" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    small = [t.encode().lower() for t in texts]
    want = plain_byte_scores([t for i, t in enumerate(small) if i % 5 != 1], small)
    assert [got[i] for i in range(len(texts))] == pytest.approx(want, rel=1e-5)


def test_listing_a_large_block_takes_little_memory():
    letters = np.random.default_rng(1).choice(np.frombuffer(b"etaoinshr dlu", dtype=np.uint8), (800, 10_000))
    n = len(letters)
    columns = {"at": list(range(n)), "doc_id": list(range(n)), "held_out": [False] * n, "text": [row.tobytes() for row in letters]}
    pieces = list(language_model._pieces([pa.RecordBatch.from_pydict(columns)]))
    tracemalloc.start()
    try:
        listed = sum(sum(rows.column("size").to_pylist()) for rows in language_model._listed(pieces, np.array([int.from_bytes(b"eht", "big")])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert listed == len(np.unique(language_model.windows(language_model._joined(columns["text"])[0]))) and peak < 150_000_000


def test_byte_model_is_a_distribution():
    data, _ = language_model._joined([prose(i, 50).encode() for i in range(40)])
    keys, n = np.unique(language_model.windows(data), return_counts=True)
    model = language_model.levels(keys, n, language_model.DEPTH, {})
    contexts = np.concatenate([model[6].contexts[::50], [int.from_bytes(b"xk\xffabc", "big"), int.from_bytes(b"nab\xff\xff\xff", "big")]])
    every = (contexts[:, None] << 8 | np.arange(256)).ravel()
    assert (10.0 ** language_model.probabilities(model, every)).reshape(-1, 256).sum(axis=1) == pytest.approx(1)


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (None, vectors[0].tolist())]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    found = defaultdict(list)
    for r in got.orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    wide, hits = vectors.astype(float), 0
    assert set(found) == set(range(0, 3000, 20))
    for q, near in found.items():
        score = (wide * wide[q]).sum(axis=1)
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0])) and all(s == score[i] for i, s in near)
        score[q] = -np.inf
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(3000), -score))[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9
    assert [i for i, _ in found[100]] == list(range(101, 121))
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert neighbours.nearest(few, F.lit(True)).count() == 6 and neighbours.nearest(few.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav><div class='ad'>Buy it, now.</div>"
            "<article><h1>A &amp; B</h1><p>One,\n two.<p>Three <b>four</b>. <script>x='</p>'</script></p><ul><li>five</ul>"
            "<div class=comments><p>Nice, very nice.</p></div></article><footer>&copy;</footer>",
            "A & B\nOne, two.\nThree four.\nfive",
        ),
        (
            "<body><div id=wrap><div><a href=1>Start</a> <a href=2>News</a></div><div class=text><h2>Head</h2>"
            "<p>A long sentence, with marks. And one more.</p><p>Short.</p><p>Again a long one, as before; it ends.</p></div></div>",
            "Head\nA long sentence, with marks. And one more.\nShort.\nAgain a long one, as before; it ends.",
        ),
        (
            f"<article><p title='{'x' * 5000}>y'>One, two.</p></article>",
            "One, two.",
        ),
        (
            "<body><article><h1>On ducks</h1><p>Ducks swim, dive and fly, as all agree; they also walk.</p>"
            "<section id=discussion><p>We saw ducks, geese and swans. All of them swam, as expected.</p></section>"
            "<section id=related-work><p>Others, too, have seen ducks. None has seen them run.</p></section><p class=side>They have sides.</p>"
            "<ul><li><a href=1>Ducks of the north</a></li><li><a href=2>Ducks of the south</a></li></ul>"
            "<div class=newsletter><p>Get more ducks, every day, by mail. It is free.</p></div></article>"
            "<div><p>Another page, with a long text of its own. Read it, please.</p></div></body>",
            "On ducks\nDucks swim, dive and fly, as all agree; they also walk.\nWe saw ducks, geese and swans. All of them swam, as expected.\n"
            "Others, too, have seen ducks. None has seen them run.\nThey have sides.\nDucks of the north\nDucks of the south",
        ),
        (
            "<body><div class=article-body><p>One, two.</p></div><div><p>Three.</p></div></body>",
            "One, two.",
        ),
        ("", ""),
        (None, ""),
        ("<p", "<p"),
        ("<script>alert(1)", ""),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize(("dtype", "end"), [("<u2", 9), (">u2", 0), ("<u4", 10), ("<u2", 0x0B0A)])
def test_token_files(spark, tmp_path, dtype, end):
    """Files of several blocks, cut anywhere between tokens; one is empty and one starts like a byte order mark."""
    chance = random.Random(end)
    common = [1, 10, 2560, 2570, 256, 0xBBEF, 0xC4BF]
    documents = [[t for t in chance.choices(common, k=n) if t != end] for n in [3, 0, 7_000, 5, 1, *range(300)]]
    tokens = [t for d in documents for t in [*d, end]]
    start = np.frombuffer(b"\xef\xbb\xbf\xc4", dtype=dtype).tolist()
    tail = [*start, 1, end, 2, 2]
    cuts = [0, 3, 3, 3_000, 9_001, len(tokens)]
    parts = [tokens[a:b] for a, b in zip(cuts, cuts[1:], strict=False)] + [tail]
    for k, part in enumerate(parts):
        (tmp_path / f"part {k}").write_bytes(np.array(part, dtype=dtype).tobytes())
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, 5001)
    try:
        got = token_scan.document_lengths(spark, str(tmp_path), end, dtype).orderBy("document").collect()
    finally:
        spark.conf.unset(size)
    assert [tuple(r) for r in got] == list(enumerate([*map(len, documents), len(start) + 1, 2], 1))


def test_no_token_files(spark, tmp_path):
    assert token_scan.document_lengths(spark, str(tmp_path), 9).count() == 0


def test_branches_are_ranked(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", "thanks", None), (2, 1, 99, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    out = reply_trees.formatted_conversations(messages, best=2).orderBy("conv_id", "rank").collect()
    assert [(r["conv_id"], r["rank"], r["leaf_id"]) for r in out] == [(1, 1, 4), (1, 2, 2), (2, 1, 1)]
    assert out[0]["formatted"] == "<turn>user\nq</turn>\n<turn>assistant\ngood</turn>\n<turn>user\nthanks</turn>\n"


def test_formatting_is_reversible(spark):
    # Made-up turns that hold control strings and parts of them.
    chance, bits = random.Random(6), ["<turn>", "</turn>", "\n", "\\", "<", "/turn>", "é", "<\\turn>", "turn>", "a"]
    said = [(c, t, chance.choice(["user", "assistant", None, "a\nb\\"]), "".join(chance.choices(bits, k=9)) if t % 4 else None) for c in range(40) for t in range(c % 9 + 1)]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    written = reply_trees.formatted_conversations(reply_trees.linear_replies(turns))
    read = written.select("conv_id", reply_trees.parsed_turns(F.col("formatted")).alias("turns"), reply_trees.loss_texts(F.col("formatted"), F.col("loss")).alias("learnt"))
    for r in read.collect():
        own = [(role or "", text or "") for c, _, role, text in said if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["learnt"] == [text for role, text in own if role == "assistant"]
    assert conversation_digests(turns).count() == 40 and conversation_digests(turns.limit(0)).count() == 0


def test_equal_scores_go_to_the_smallest_ids(spark):
    rows = [(i, [1.0 if j in (0, i + 1) else 0.0 for j in range(201)]) for i in range(200)] + [(1000, [1.0] + [0.0] * 200)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1000, parts=1)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == list(range(20))


def test_many_spans_take_time_in_proportion():
    def seconds(n: int) -> float:
        text = "\u200b" + " ".join(f"a{i}@b.de" for i in range(n))
        start = time.perf_counter()
        assert len(pii.personal_spans(text)) == n
        return time.perf_counter() - start

    assert min(seconds(20_000) for _ in range(3)) < 20 * min(seconds(2_500) for _ in range(3))


def test_number_grids_are_laid_over_each_other_once(spark):
    docs = spark.createDataFrame([(1, "0 " * 16_000), (2, prose(3, 300)), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "0 " * 40), (8, prose(5, 30))], "item_id long, text string")
    got = decontamination.leaked_passages(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["points"]) for r in got] == [(1, 7, 40)]


def plain_leaks(doc: str, item: str) -> int:
    """The best stretch over all shifts, if it starts from a window that a mask lets through."""
    a, b = doc.split(), item.split()
    best = 0
    for shift in range(-len(b), len(a)):
        over = [(a[i + shift], b[i]) for i in range(len(b)) if 0 <= i + shift < len(a)]
        same = [x == y for x, y in over]
        if not any(all(same[i + j] for j, bit in enumerate(m) if bit == "1") for m in decontamination.MASKS for i in range(len(same) - len(m) + 1)):
            continue
        now = 0
        for x in same:
            now = max(0, now + (1 if x else -decontamination.MISMATCH))
            best = max(best, now)
    return best if best >= min(decontamination.LEAST_POINTS, -(-len(b) * 6 // 10)) else 0


def test_leaks_equal_a_plain_search(spark):
    chance, items = random.Random(8), [prose(1000 + i, 15 + i) for i in range(8)]
    docs = []
    for i in range(60):
        words = prose(i, 40).split()
        part = items[i % 8].split()[chance.randrange(3) : chance.randrange(12, 24)]
        for _ in range(i % 4):
            part[chance.randrange(len(part))] = "other"
        docs.append(" ".join(words[:20] + part + words[20:]))
    want = {(i, j): n for i, d in enumerate(docs) for j, t in enumerate(items) if (n := plain_leaks(d, t))}
    got = decontamination.leaked_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"]): r["points"] for r in got.collect()} == want and 20 < len(want) < 60
