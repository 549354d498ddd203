"""The corpus operators against brute force, exact round trips and held-out labels; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwindows.llm import (
    bpe, chat_trees, exact_dedup, quality_classifier, quality_rules, secret_scan, simhash_dedup, source_mixing, token_files, toxicity,
)
from cardwindows.llm.components import components
from cardwindows.llm.units import UnitEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, kept string"
ODD = [None, "", " \t\n", "a", "a  b", "a b", "a\x0bb", "x " * 30_000, "é ß 漢字 😀   end ", "<|endoftext|> it's", "one two three one two three " * 20]


def draw_text(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choice(["alpha", "Beta", "gamma,", "delta\n", "eps", "zeta", "eta", "theta."]) + str(rnd.randint(0, 40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(3)
    made = [draw_text(rnd, rnd.randint(1, 200)) for _ in range(60)]
    near = [made[0] + " end", made[1].replace("alpha", "alphas", 1)]
    return ODD + made + made[:10] + made[:3] * 5 + near + [None, ""]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with odd texts, a null source, and extra columns whose names operators use themselves."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"host{i % 3}", 1, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, empty):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.copy_groups(docs).collect()} == expected
    # A filter that is far too small only sends more rows through the shuffle.
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.copy_groups(docs, max_filter_bits=64).collect()} == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in groups.values())
    assert exact_dedup.copy_groups(empty).count() == 0


def test_components(spark):
    rnd = random.Random(5)
    links = [(rnd.randint(0, 150), rnd.randint(0, 150)) for _ in range(90)] + [(k, k + 1) for k in range(200, 260)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: root[n] for n in linked}


def test_near_groups(docs, texts, empty):
    prints = [simhash_dedup.fingerprint(t) & (2**64 - 1) for t in texts]
    root = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert simhash_dedup.near_groups(empty).count() == 0


def test_one_row_stays_of_copies_that_share_an_id_or_have_none(spark):
    text = " ".join(f"word{k}" for k in range(290))
    near = text + " end"
    assert 0 < (simhash_dedup.fingerprint(text) ^ simhash_dedup.fingerprint(near)).bit_count() <= 3
    rows = [(1, text), (1, text), (None, text), (None, near), (2, near), (1, near), (None, "alone"), (None, "alone"), (3, "other words"), (3, "third text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    single = [(None, "alone"), (3, "other words"), (3, "third text here")]
    assert order(exact_dedup.drop_copies(docs)) == sorted([(1, text), (1, near), *single], key=str)
    assert exact_dedup.copy_groups(docs).where("kept").count() == 5
    kept = order(simhash_dedup.drop_near_copies(docs))
    assert len(kept) == 4 and [r for r in kept if r[0] != 1] == sorted(single, key=str)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_pigeonhole_thresholds_lose_no_pair(distance):
    rnd = np.random.default_rng(1)
    both = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    plan = simhash_dedup.search_plan(1000, both, distance)
    assert sum(t + 1 for _, t in plan) == distance + 1
    for _ in range(300):
        differing = set(rnd.permutation(64)[:distance].tolist())
        assert any(len(differing & set(bits)) <= threshold for bits, threshold in plan)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    from xxhash import xxh64_intdigest

    words = "A b c d b c d".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint("A b\tc  d b\nc d ") & (2**64 - 1) == expected
    assert simhash_dedup.fingerprint(" \n") == 0


def brute_counts(text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {k + n for k, window in enumerate(windows) if counts[window] > 1 for n in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed


def test_quality_counts(docs, texts, empty):
    found = {r[0]: tuple(r)[1:] for r in quality_rules.quality_report(docs).collect()}
    assert found == {i: (*brute_counts(t), not brute_counts(t)[5]) for i, t in enumerate(texts)}
    assert quality_rules.quality_report(empty).count() == 0


def test_time_of_counts_does_not_grow_with_the_square_of_the_lines(spark):
    text = "\n".join(f"line {k} has words of its own, number {k + 1}" for k in range(20_000))
    start = time.monotonic()
    found = quality_rules.quality_report(spark.createDataFrame([(1, text, "h")], "doc_id long, text string, source string")).collect()
    assert time.monotonic() - start < 60
    assert [tuple(r) for r in found] == [(1, *brute_counts(text), not brute_counts(text)[5])]


def test_boilerplate_is_removed_and_copies_are_not_boilerplate(spark):
    # Lines are compared with their numbers left out, so the words differ in letters.
    letters = str.maketrans("0123456789-", "abcdefghijk")
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n)).translate(letters)
    notice = "All rights reserved. " + " ".join(f"term{k}" for k in range(60))
    rows = [(i, f"{own(i, 80)}\n{notice}\n{own(-i - 1, 40)}", "h") for i in range(30)]
    rows += [(100 + i, f"{own(500 + i, 5)}\n{notice}\n{own(600 + i, 5)}", "h") for i in range(5)]
    rows += [(200 + i, "\n".join(own(900 + k, 30) for k in range(4)), "h") for i in range(40)]
    cleaned = quality_rules.clean(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    kept = {r.doc_id: r.text for r in cleaned}
    assert set(kept) == {*range(30), *range(200, 240)}  # those with little but the notice are rejected
    assert kept[3] == f"{own(3, 80)}\n{own(-4, 40)}" and kept[200] == rows[-1][1]


def test_blocks_of_lines_are_boilerplate_and_near_copies_are_not(spark):
    letters = str.maketrans("0123456789-", "abcdefghijk")
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n)).translate(letters)
    footer = "\n".join(own(-k - 1, 15) for k in range(4))
    article = lambda i: "\n".join(own(1000 * i + k, 10) for k in range(10, 18))
    rows = [(i, f"{article(i)}\n{footer}", "h") for i in range(30)]
    rows += [(100 + i, f"{own(500 + i, 5)}\n{footer}", "h") for i in range(5)]
    # Copies of two and of twelve lines, each with another word somewhere, and exact copies.
    for start, lines in ((1000, 2), (2000, 12)):
        for i in range(60):
            words = [own(start + k, 40).split() for k in range(lines)]
            words[i % lines][i % 37] = own(start + 100 + i, 1)
            rows.append((start + i, "\n".join(map(" ".join, words)), "h"))
    rows += [(3000 + i, "\n".join(own(3000 + k, 30) for k in range(4)), "h") for i in range(40)]
    kept = {r.doc_id: r.text for r in quality_rules.clean(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: article(i) if i < 30 else text for i, text, _ in rows if not 100 <= i < 105}


def texts_that_begin_alike() -> list[tuple[int, str, str]]:
    """40 documents of one long line that differ only after 40 words, each with the same notice; and 5 with little but the notice."""
    letters = str.maketrans("0123456789", "abcdefghij")
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n)).translate(letters)
    notice = words("notice", 60)
    rows = [(i, f"{words('open', 40)} {words(f'own{i}', 300)}\n{notice}", "h") for i in range(40)]
    return rows + [(100 + i, f"{words(f'few{i}', 5)}\n{notice}", "h") for i in range(5)]


def test_report_tells_lines_apart_by_all_their_words(spark):
    docs = spark.createDataFrame(texts_that_begin_alike(), "doc_id long, text string, source string")
    assert {r.doc_id for r in quality_rules.quality_report(docs).where("kept").collect()} == set(range(40))


def test_notices_are_removed_from_texts_that_begin_alike(spark):
    rows = texts_that_begin_alike()
    cleaned = quality_rules.clean(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: text.split("\n")[0] for i, text, _ in rows[:40]}


def test_all_copies_of_a_notice_in_a_document_count_as_removed(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    words = lambda name, n: [f"{name}x{k}".translate(letters) for k in range(n)]
    # Numbers make copies of the notice differ in every word, but not as a line.
    notice = lambda number: " ".join(f"{word}{number}" for word in words("notice", 60))
    text = lambda i, copies: "\n".join([" ".join(words(f"own{i}", 40)), *map(notice, range(i, i + copies))])
    rows = [(i, text(i, 1), None) for i in range(30)] + [(100, text(100, 3), None), (5, text(5, 1), None), (None, text(101, 1), None), (102, None, None), (103, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = quality_rules.quality_report(docs)
    assert Counter(r.doc_id for r in report.where("kept").collect()) == Counter([*range(30), 5, None])
    assert {r.doc_id for r in report.where("NOT kept AND NOT base_failed").collect()} == {100}
    cleaned = quality_rules.clean(docs).collect()
    assert Counter(r.text for r in cleaned) == Counter(text(i, 0) for i in [*range(30), 5, 101])
    # Documents are judged by their totals, so their lines are not shuffled for it.
    assert not re.search(r"\blines#", report._jdf.queryExecution().executedPlan().toString())


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    letters = str.maketrans("0123456789-", "abcdefghijk")
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n)).translate(letters)
    rows = [(i, f"{own(i, 80)}\nRead more\nAll rights are reserved", "h") for i in range(30)]
    for others in (0, 4000):
        docs = spark.createDataFrame(rows + [(100 + i, own(100 + i, 3), "h") for i in range(others)], "doc_id long, text string, source string")
        kept = {r.doc_id: r.text for r in quality_rules.clean(docs).collect()}
        assert kept == {i: own(i, 80) + ("\nRead more" if others else "") for i in range(30)}


def test_water_filling(spark):
    rnd = random.Random(2)
    for total_share in (0.3, 1.5, 1.99):
        sizes = [(f"s{k}", rnd.randint(0, 1000), float(rnd.randint(0, 4))) for k in range(12)]
        total = total_share * sum(s for _, s, w in sizes if w)
        target, full = dict.fromkeys((k for k, _, _ in sizes), 0.0), set()
        while True:
            left = total - sum(2.0 * s for k, s, w in sizes if k in full)
            weight = sum(w for k, _, w in sizes if k not in full)
            target = {k: 2.0 * s if k in full else left * w / weight if w else 0.0 for k, s, w in sizes}
            over = {k for k, s, w in sizes if k not in full and w and target[k] > 2.0 * s}
            if not over:
                break
            full |= over
        table = spark.createDataFrame(sizes, "source_key string, source_size long, weight double")
        found = {r.source_key: r.target for r in source_mixing.water_fill(table, total, 2.0).collect()}
        assert found == pytest.approx(target)


def test_mix_meets_its_targets(docs, texts, empty):
    plan = source_mixing.mixing_plan(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in plan:
        assert r.size == len(re.findall("[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    for r in plan:
        assert r.source_size == sizes[source[r.doc_id]]
        assert abs(taken[source[r.doc_id]] - r.target) <= longest[source[r.doc_id]] / 2 + 1
    assert sorted(plan) == sorted(source_mixing.mixing_plan(docs.repartition(7)).collect())
    mixed = source_mixing.mix(docs)
    words = Counter()
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        words[r.doc_id] += len(re.findall("[^\x20\x09-\x0D]+", r.text))
    assert mixed.columns == docs.columns and words == {r.doc_id: r.taken for r in plan if r.taken}
    assert source_mixing.mixing_plan(empty).count() == 0


def test_byte_pairs_equal_the_tokenizers_library(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    rnd = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "a", "aaaa", "the", "'s", "12", "...", "é", "\x1c", "\x85", "²", "漢", "😀", "<|endoftext|>", " ", "́", "==="]
    samples = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25))) for _ in range(3000)] + ["a" * 3000, " " * 999]
    expected = [e.ids for e in library.encode_batch(samples, add_special_tokens=False)]
    with open(TOKENIZER, encoding="utf-8") as source:
        definition = source.read()
    assert bpe._encoder(definition).encode(pa.array(samples)).to_pylist() == expected
    assert token_files._encoder(definition).encode(pa.array(samples)).to_pylist() == expected
    found = {r[0]: tuple(r)[1:] for r in bpe.round_trip(docs, TOKENIZER).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert bpe.round_trip(empty, TOKENIZER).count() == 0


def test_token_files(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(TOKENIZER), 0
    folder = str(tmp_path / "files")
    manifest = token_files.write_token_files(docs, folder, TOKENIZER, shard_tokens=20_000).collect()
    found = {r.key: tuple(r)[1:] for r in token_files.read_documents(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shard = token_files.Shard(f"{folder}/{manifest[0].file}", manifest[0].id_bytes)
    assert shard.find(np.array([12345], np.int64))[1].tolist() == [-1]  # a key that is not there


def test_documents_are_found_by_key_across_shards(spark, empty, tmp_path):
    from tokenizers import Tokenizer

    library, rnd = Tokenizer.from_file(TOKENIZER), random.Random(8)
    texts = {f"k{k:03d}": draw_text(rnd, 40) for k in range(300)} | {None: "without a key"}
    docs = spark.createDataFrame([*texts.items(), ("k007", texts["k007"])], "name string, text string")
    folder = str(tmp_path / "files")
    manifest = token_files.write_token_files(docs, folder, TOKENIZER, id_col="name", shard_tokens=5000)
    assert manifest.count() > 3 and {r.id_bytes for r in manifest.collect()} == {2}
    wanted = [*texts, "k007", "a", "k0071", "z"]
    found = token_files.find_documents(spark.createDataFrame([(k,) for k in wanted], "key string"), folder).collect()
    expected = {k: [*library.encode(t, add_special_tokens=False).ids, 2] for k, t in texts.items()}
    assert Counter(r.key for r in found) == Counter(wanted)
    assert all(r.ids == expected.get(r.key) for r in found)
    nothing = str(tmp_path / "nothing")
    assert token_files.write_token_files(empty, nothing, TOKENIZER).count() == 0
    assert token_files.read_documents(spark, nothing).count() == 0
    assert [r.ids for r in token_files.find_documents(spark.createDataFrame([(1,)], "key long"), nothing).collect()] == [None]


def test_long_units_are_not_remembered():
    encoder = UnitEncoder(lambda units: [np.frombuffer(unit.encode(), np.uint8).astype("<u4").tobytes() for unit in units])
    texts = pa.array([f"a {'漢' * 5000}{k} b" for k in range(200)])
    assert encoder.encode(texts).to_pylist() == [list(text.encode()) for text in texts.to_pylist()]
    assert max(map(len, encoder.known)) == 1


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    assert sorted(token_files.PerfectHash.build(keys).slots(keys).tolist()) == list(range(len(keys)))
    assert token_files.PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1] * 3


def test_chat_sequences(spark):
    # Made-up chats: shared beginnings, template marks, odd roles, nulls, repeated and missing turns.
    marks = r"\### Assistant: </turn> <turn>a <\turn <\\/turn ok <"
    chats = {
        1: [("user", "hi"), ("assistant", "hello"), ("user", "bye")], 2: [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "")],
        3: [("user", "hi"), ("assistant", "hello")], 4: [("user", marks), ("assistant", marks)], 5: [(None, None), ("a\nb\\n", "<|endoftext|>\n")],
        6: [("user", "hi"), ("assistant", "hello"), ("user", "bye")], 7: [("assistant", "x" * 50_000)],
    }
    rows = [(c, k, role, text) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    written = chat_trees.chat_sequences(turns, TOKENIZER).collect()
    found = {r.conv_id: r for r in chat_trees.read_conversations(chat_trees.chat_sequences(turns, TOKENIZER), TOKENIZER).collect()}
    for conv, said in chats.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
        loss = "".join(text for role, text in said if role == "assistant")
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(said), hashlib.sha256(whole.encode()).hexdigest())
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for row in written:  # positions count the tokens that a conversation attends to
        before = sum(s.end - s.start for s in row.attends_to)
        assert row.position_ids == list(range(before, before + len(row.ids)))
    assert sum(len(r.ids) == 0 for r in written if r.conv_id in (1, 3, 6)) >= 1  # equal turns are written once
    assert chat_trees.chat_sequences(turns.limit(0), TOKENIZER).count() == 0


def test_toxic_spans(spark):
    # The insults are made-up words with varying ends.
    rnd = random.Random(6)
    rows = []
    for i in range(600):
        words = [rnd.choice("abcdefg") + rnd.choice(["lo", "ri", "ta", "mes"]) * rnd.randint(1, 3) for _ in range(60)]
        if i % 4 == 0:
            words[rnd.randint(0, 59)] = "grobzik" + rnd.choice(["", "en", "a", "ul", "ost"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxic_spans(docs, labels).collect()}
    right = [(found[i].score >= 0.7) == bool(y) for i, _, y in rows if i >= 400]
    assert np.mean(right) > 0.97 and found[1000].score == found[1001].score == 0
    (span,) = found[404].spans
    assert rows[404][1][span.start : span.end].startswith("grobzik")
    harmless = toxicity.toxic_spans(docs, labels.where("toxic = 0")).agg(F.max("score")).first()[0]
    assert harmless < 1e-6


def test_short_words_can_be_toxic():
    # The insult is a made-up word of three letters.
    texts = [f"word{i} alo {'kox' if i % 4 == 0 else 'ari'} , mes{i}" for i in range(200)]
    assert toxicity.toxic_words(texts, [int(i % 4 == 0) for i in range(200)]) == {"kox"}


def test_marginals_equal_enumeration():
    from itertools import product

    scores, pairs = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.2, -0.7], [-0.4, 0.9]])
    weights = {tags: np.exp(sum(s for s, y in zip(scores, tags) if y) + sum(pairs[a, b] for a, b in zip(tags, tags[1:]))) for tags in product((0, 1), repeat=4)}
    total = sum(weights.values())
    single, both = toxicity.marginals(scores[:, None], pairs)
    assert single[:, 0] == pytest.approx([sum(w for tags, w in weights.items() if tags[k]) / total for k in range(4)])
    assert both[1, 0] == pytest.approx(sum(w * sum(p == (1, 0) for p in zip(tags, tags[1:])) for tags, w in weights.items()) / total)


def test_quality_scores(spark):
    rnd = random.Random(8)
    rows = [(i, " ".join(f"w{rnd.randint(0, 999)}" + ("!!" if i % 3 == 0 else "") for _ in range(40)), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 250], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality_classifier.quality_scores(docs, labels).collect()}
    assert np.mean([(found[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 250]) > 0.97
    assert found[1000] == found[1001] and all(0 <= s <= 1 for s in found.values())
    assert {r.score for r in quality_classifier.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_secret_scan(spark):
    # Made-up credentials and checksums.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    shown = lambda i: (["set", "token", "="], 1) if i % 2 else (["see", "commit", "id"], 0)
    labelled = spark.createDataFrame([("a/b", key(i), [*shown(i)[0], "and", "more"], shown(i)[1]) for i in range(300)], "path string, candidate string, around array<string>, label int")
    texts = [f'we {" ".join(shown(i)[0])} "{key(1000 + i)}" and more text' for i in range(60)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)] + [(90, None, "p", "x"), (91, "", "p", "x"), (92, "short words only", "p", "x")], "doc_id long, text string, source string, candidate string")
    found = {r.doc_id: r for r in secret_scan.scan(docs, labelled).collect()}
    assert set(found) == set(range(60))
    assert all(found[i].is_secret == bool(i % 2) and found[i].start == texts[i].index(key(1000 + i)) + 1 for i in range(60))


def test_every_run_is_a_finding_with_its_own_words(spark):
    # Made-up credentials and checksums.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    labelled = [("a/b", key(i), ["token", "=", "x"] if i % 2 else ["commit", "id", "x"], i % 2) for i in range(300)]
    texts = [
        f'{{"commit":"{key(1001)}","token":"{key(1002)}"}}', f"é commit {key(1003)} is long past, so set token = {key(1003)}",
        f"TOKEN={key(1004)};COMMIT={key(1005)}", f"token = {key(1006)},{key(1007)}",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = secret_scan.scan(docs, spark.createDataFrame(labelled, "path string, candidate string, around array<string>, label int")).collect()
    places = {(i, m.start() + 1) for i, t in enumerate(texts) for m in re.finditer("[0-9a-f]{40}", t)}
    assert {(r.doc_id, r.start) for r in found} == places and len(found) == 8
    assert [r.is_secret for r in sorted(found, key=lambda r: (r.doc_id, r.start))] == [False, True, False, True, True, False, True, True]


def test_secret_scan_without_labelled_findings(spark, empty):
    none = spark.createDataFrame([], "path string, candidate string, around array<string>, label int")
    assert secret_scan.scan(empty, none).collect() == []
    made_up = spark.createDataFrame([(1, "token = " + "0a1b2c3d4e" * 4, "host")], "doc_id long, text string, source string")
    assert [(r.probability, r.is_secret) for r in secret_scan.scan(made_up, none).collect()] == [(None, None)]
