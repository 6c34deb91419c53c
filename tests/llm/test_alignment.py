"""Token alignment against whole texts encoded and merged byte by byte."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from tillroll.llm import alignment

# Made-up texts: control strings, characters of several bytes, white space of all kinds, and the mark that stands for a space.
TEXTS = [None, "", " ", "a", "Hello, world! Hello, you.", "héllo wörld 日本 😀 \U0001F9FF end", " a  b\n c\n\n  d \n \n e\t\tf ", "x▁y z",
         "<|endoftext|> <s> </s> <0x41> <unk>", "a\x00b\r\n\r\nc", "ﬁ Å Å    x 　", "the cat " * 3000, "nospace" * 2000,
         "don't I'm 12 345 ... \n", "the cat", "\n\n", "é"]


def aligned(aligner, text):
    """Numbers of tokens, groups, links, the links and the digest of the groups, or None."""
    ids_a, ids_b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    a, b = [[(i, known[i]) for i in ids] for ids, known in ((ids_a, aligner.bytes_a), (ids_b, aligner.bytes_b))]
    whole = (" " + text).encode()
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return None
    owners = [[k for k, (_, x) in enumerate(tokens) for _ in x] for tokens in (a, b)]
    links = sorted(set(zip(*owners)))
    groups, group = [], ([], [])
    for at, (i, j) in enumerate(zip(*owners)):
        end_a, end_b = (at + 1 == len(whole) or own[at + 1] != own[at] for own in owners)
        if end_a:
            group[0].append(str(ids_a[i]))
        if end_b:
            group[1].append(str(ids_b[j]))
        if end_a and end_b:
            groups.append("|".join(map(",".join, group)))
            group = ([], [])
    return len(a), len(b), len(groups), [(ids_a[i], ids_b[j]) for i, j in links], hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("common_pairs", [alignment.COMMON_PAIRS, 5])
def test_alignment_equals_a_plain_one(spark, monkeypatch, common_pairs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = alignment.Aligner(*files)
    rows = [(i, text, "k", 1) for i, text in enumerate(TEXTS + TEXTS[4:6])] + [(None, "no key", None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, keys string, row int").repartition(3)
    plain = {row[0]: aligned(aligner, row[1] or "") for row in rows}
    counts = Counter(link for found in plain.values() if found for link in found[3])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = {key: (0,) * 6 + ("",) if not found else (
        *found[:3], len(found[3]), sum(counts[x] == best[x[1]] for x in found[3]), sum(counts[x] for x in found[3]), found[4])
        for key, found in plain.items()}
    assert expected[7][0] == 0 and sum(v[0] > 0 for v in expected.values()) >= 15
    assert {r.doc_id: tuple(r)[1:] for r in alignment.align(table, *files).collect()} == expected
    assert alignment.align(table.limit(0), *files).count() == 0
