"""Quality rules, near duplicates, mixing and packing on small tables made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from tillroll.llm import mixing, packing, quality, simhash, tokens, training_order
from tillroll.session import fresh_folder

SCHEMA = "doc_id long, text string, lang string, source string, size int, place string, scope string"


def sentence(rng, words=60):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    texts = [sentence(rng) for _ in range(300)]
    texts[250:] = [" ".join(w + "###" for w in t.split()) for t in texts[250:]]  # junk
    long = sentence(rng, 30_000)
    near = long.replace(" ", " x ", 1)
    odd = [None, "", " \t\n", "one two", texts[0], near, "a b c d e " * 8, "é\n\né\nü ü\né", long]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "a", "b", None][i % 4], 1, "x", None) for i, t in enumerate(texts + odd)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


@pytest.fixture
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def facts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_statistics_and_verdicts(documents):
    found = quality.quality_verdicts(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert len(found) == documents.count()
    for row in found:
        assert tuple(row[c] for c in quality.STATISTICS) == facts(texts[row.doc_id])
        few = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert row.base_failed == few
        assert row.kept == (not few and not 250 <= row.doc_id < 300), row


def test_small_sources_and_languages_are_judged_by_their_own_language(spark):
    rng = random.Random(11)
    long_words = lambda: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(14, 26))) for _ in range(60))
    junk = lambda text: " ".join(w + "###" for w in text.split())  # made up for the test
    rows = [(sentence(rng), "en", "large") for _ in range(150)]
    rows += [(long_words(), "fi", "large") for _ in range(120)] + [(long_words(), "fi", "small") for _ in range(5)]
    rows += [(long_words(), "zh", f"s{i % 3}") for i in range(30)] + [(sentence(rng), "de", "small") for _ in range(30)]
    clean = len(rows)
    rows += [(junk(long_words()), "fi", "small"), (junk(long_words()), "zh", "s1"), (junk(sentence(rng)), "de", "small")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    verdicts = {r.doc_id: r.kept for r in quality.quality_verdicts(table).collect()}
    assert verdicts == {i: i < clean for i in range(len(rows))}


def test_other_sources_do_not_change_how_well_one_is_fitted(spark):
    rng = random.Random(8)
    slow = [("en", "slow", 100, int(400 * np.exp(rng.expovariate(1))), 0, 0, 0) for _ in range(400)]  # its core moves for long
    calm = [("en", f"s{i % 40}", 100, 500, 0, 0, 0) for i in range(4000)]
    schema = "lang string, source string, " + ", ".join(f"{c} long" for c in quality.STATISTICS)

    def centre(rows):
        groups, models = quality.fit(spark.createDataFrame(rows, schema))
        return groups.where("_source = 'slow'").join(models, "scope").first()["m_0"]

    assert centre(slow + calm) == pytest.approx(centre(slow), abs=1e-9)


def test_one_more_text_changes_no_clear_verdict(spark):
    rng = random.Random(21)
    long_words = lambda: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(12, 20))) for _ in range(60))
    # Made up for the test: few and many texts of two languages, with one junk text in each.
    rows = [("en", sentence(rng)) for _ in range(101)] + [("fi", long_words()) for _ in range(101)]
    junk = [(lang, " ".join(w + "###" for w in text.split())) for lang, text in (rows[0], rows[-1])]
    for size in (1, 12, 100, 101):
        some = rows[:size] + rows[101:101 + size] + (junk if size > 2 else [])
        table = spark.createDataFrame([(i, text, lang, "s") for i, (lang, text) in enumerate(some)],
                                      "doc_id long, text string, lang string, source string")
        verdicts = {r.doc_id: r.kept for r in quality.quality_verdicts(table).collect()}
        assert verdicts == {i: i < 2 * size for i in range(len(some))}, size


def test_centre_and_scatter_are_those_of_the_tightest_three_quarters(spark):
    rng = np.random.default_rng(4)
    count = 3000
    words = np.full(count, 400)
    letters = (400 * np.exp(rng.normal(1.6, 0.2, count))).astype(int)
    symbols, lines = (400 * rng.normal(0.5, 0.1, count) ** 2).astype(int), (40 * rng.normal(0.5, 0.1, count) ** 2).astype(int)
    letters[:450], symbols[:450] = 8000, 1600  # a cluster of junk
    table = np.stack([words, letters, symbols, lines, rng.integers(0, 40, count)], 1)
    schema = "lang string, source string, " + ", ".join(f"{c} long" for c in quality.STATISTICS)
    _, models = quality.fit(spark.createDataFrame([("en", "a", *map(int, row)) for row in table], schema))
    found = models.where("scope.level = 2").first()

    n = table[:, 0] + quality.PRIOR_WORDS
    x = np.stack([np.log((table[:, 1] + 250) / n), np.sqrt(table[:, 2] / n), np.sqrt(10 * table[:, 3] / n), table[:, 4] / n], 1)
    harmless = np.diag(list(quality.HARMLESS_SPREAD.values())) ** 2
    core = x[450:]
    for _ in range(50):
        centre, scatter = core.mean(0), np.cov(core.T, bias=True)
        distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(scatter + harmless), x - centre)
        core = x[np.argsort(distance)[:int(0.75 * count)]]
    assert found["n"] == count
    assert [found[f"m_{i}"] for i in range(4)] == pytest.approx(centre, abs=0.01)
    expected = scatter * quality._core_factor()
    assert [found[f"c_{i}_{i}"] for i in range(4)] == pytest.approx(np.diag(expected), rel=0.1)


def test_quality_keeps_columns(documents):
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(250))
    assert quality.keep_good(documents.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat SAT on the mat, the cat sat on the Mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_find_every_pair_within_four_bits(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    prints = [base]
    for _ in range(6):  # chains and crowds of near values
        moved = prints[-1].copy()
        for _ in range(3):
            moved ^= np.uint64(1) << rng.integers(0, 64, len(moved)).astype(np.uint64)
        prints.append(moved)
    crowd = base[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    values = np.unique(np.concatenate([*prints, crowd]))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.link_fingerprints(table)).collect()}
    group = {int(v): int(v) for v in values.view(np.int64)}
    changed = True
    while changed:
        changed = False
        for v in group:
            near = [u for u in group if ((u ^ v) & (1 << 64) - 1).bit_count() <= 4]
            low = min(group[u] for u in near)
            changed |= low < group[v]
            group[v] = low
    assert {v: found.get(v, v) for v in group} == group


def test_near_duplicates(documents):
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(documents).collect()}
    assert rows[304] == 0 and rows[305] == rows[308] == 305
    assert {rows[i] for i in (300, 301, 302)} == {300}
    kept = simhash.keep_first(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(rows.values()))
    assert simhash.keep_first(documents.limit(0)).count() == 0


def test_documents_without_a_key_are_not_mistaken_for_copies(spark):
    rng = random.Random(5)
    first, second = sentence(rng), sentence(rng)
    table = spark.createDataFrame([(None, first), (None, second), (None, first), (4, None), (5, "")], "doc_id long, text string")
    kept = sorted(map(tuple, simhash.keep_first(table).collect()), key=str)
    assert kept == sorted([(None, first), (None, second), (4, None)], key=str)


def test_one_row_of_a_group_stays_whatever_its_keys(spark):
    rng = random.Random(6)
    first, second, third = sentence(rng, 3000), sentence(rng), sentence(rng, 3000)
    near = lambda text: text.replace(" ", " x ", 1)
    rows = [(3, first), (7, near(first)), (7, second), (None, third), (None, near(third)), (None, near(first)), (7, second)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3 and {(3, first), (7, second)} < set(map(tuple, kept))
    assert [r.text in (third, near(third)) for r in kept if r.doc_id is None] == [True]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), s) for i, s in enumerate(["a"] * 900 + ["b"] * 60 + [None] * 200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = mixing.weights_in_turn(table, [1, 2, 3])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, None: 3}
    mixed = mixing.mix(table, weights).collect()
    assert len(mixed) == len(rows)
    assert {r.doc_id: r.taken for r in mixing.mix(table, weights).collect()} == {r.doc_id: r.taken for r in mixed}
    targets = {r.source: r.target for r in mixed}
    total = sum(r.size for r in mixed)
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 20
        assert target <= 3 * own[0].source_size and all(r.taken <= 3 * r.size for r in own)
    copies = Counter(r.doc_id for r in mixing.resample(table, weights).collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in mixed)
    assert mixing.mix(table.limit(0), weights).count() == 0


def test_ids_are_those_of_the_tokenizer_in_any_case(tokenizer):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(tokenizer)
    # Made-up texts with near misses of control tokens and letters followed by combining marks.
    texts = ["a <|EndOfText|> b", "<|endoftext|> <|STARTOFTEXT|>", "T\u0308 H\u0331 J\u030c t\u0308 h\u0331 j\u030c", "The the THE tHe, A1b a1B.",
             "ÀÉ İI Σ ΑΣ. ẞ", "I'M i'm DON'T", None, ""]
    ids, bounds = tokens.encode(tokenizer, pa.array(texts), 1)
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [encoder.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]


def test_packing_is_a_partition_of_the_ids(documents, tokenizer):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(tokenizer)
    texts = {r.doc_id: r.text for r in documents.collect()}
    pieces = packing.pack(documents.dropDuplicates(["doc_id"]), tokenizer, 1).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for doc_id, text in texts.items():
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.offset) == (at, len(ids), 0)
            assert p.length <= 2048 and p.length & (p.length - 1) == 0
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)


def test_pipeline_stores_the_token_ids_of_every_sequence(spark, documents, tokenizer):
    pieces = corpus_pipeline.packed_sequences(spark, documents, "").collect()
    assert pieces and all(len(p.ids) == p.length for p in pieces)
    assert all(zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in pieces)


def test_training_order_round_trip(spark, documents, tokenizer):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(tokenizer)
    some = documents.dropDuplicates(["doc_id"])
    layout, pieces = training_order.write_shards(some, fresh_folder(spark, "shards"), tokenizer, 1, 9, length=64, per_shard=50)
    numbers = np.arange(layout.sequences)
    slots = layout.slots(numbers)
    assert sorted(slots) == numbers.tolist() and (layout.sequences_at(slots) == numbers).all()
    rows = layout.read(0, layout.sequences)
    assert (layout.read(45, 10) == rows[45:55]).all()
    found: dict[int, list[int]] = {}
    for p in sorted(pieces.collect(), key=lambda p: (p.doc_id, p.start)):
        found.setdefault(p.doc_id, []).extend(rows[p.slot, p.offset:p.offset + p.length].tolist())
    assert found == {r.doc_id: encoder.encode(r.text or "", add_special_tokens=False).ids + [1] for r in some.collect()}
