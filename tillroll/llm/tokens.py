"""Token ids of Arrow text columns by a tokenizer file."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import accumulate, chain, count
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORDS_AT_ONCE = 20_000
MOST_WORDS = 1_000_000  # kept between batches; about 150 MB


def plain(word: str) -> bool:
    return word.isascii() and word.isalnum()


class Vocabulary:
    """A tokenizer and the ids of the words it has met.

    Encoding word by word is exact only if the tokenizer drops white space and never joins letters with stops; ``by_word``
    says so.  Otherwise the "words" are whole texts.  If case makes no difference to plain words, those of ASCII letters and
    digits, they share the ids of their lower-case form; in other words it can decide about control tokens and accents.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already use its cores
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        cut = self.tokenizer.pre_tokenizer
        self.by_word = bool(cut) and [x for x, _ in cut.pre_tokenize_str("ab., c.d")] == ["ab", ".,", "c", ".", "d"]
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.any_case = not any(map(plain, added)) and all(
            ids(text) == ids(text.lower()) for text in (ascii_uppercase, " ".join(ascii_uppercase), "ABC aBc"))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def parts(self, texts: pa.Array) -> pa.ListArray:
        """The texts' words, with stops and commas after a letter apart, or the texts themselves."""
        if not self.by_word:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-zß-öø-ÿ])([.,])", r"\1 \2"))

    def numbers(self, words: list[str]) -> np.ndarray:
        if len(self.number) + len(words) > MOST_WORDS or not self.by_word:
            self.forget()
        unknown = [word for word in words if word not in self.number]
        lower = {word: word.lower() for word in unknown if self.by_word and self.any_case and plain(word)}
        new = [word for word in dict.fromkeys(lower.get(word, word) for word in unknown) if word not in self.number]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.number.update(zip(some, count(len(self.ends) - 1)))
            self.ids.extend(chain.from_iterable(found))
            self.ends.extend(accumulate(map(len, found[1:]), initial=self.ends[-1] + len(found[0])))
        self.number.update((word, self.number[low]) for word, low in lower.items())
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One for each worker process."""
    return Vocabulary(path)


def encode(path: str, texts: pa.Array, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the column in one array (unsigned 32-bit), each text followed by ``end_token``, and the texts' bounds.

    ``path`` names a tokenizer file that every executor has.  Each distinct word is encoded once.
    """
    known = vocabulary(path)
    texts = pc.fill_null(texts.cast(pa.string()), "")
    parts = known.parts(texts)
    coded = parts.flatten().dictionary_encode()
    numbers = known.numbers(coded.dictionary.to_pylist())
    ids, ends = np.append(np.array(known.ids), np.uint32(end_token)), np.array(known.ends)
    firsts, sizes = np.append(ends[numbers], len(ids) - 1), np.append(ends[numbers + 1] - ends[numbers], 1)

    # The distinct words' places in the order of the texts; the last one stands for the end token.
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(counts), len(sizes) - 1)
    lengths = sizes[order]
    after = np.cumsum(lengths)
    flat = ids[np.arange(after[-1] if len(after) else 0) + np.repeat(firsts[order] - (after - lengths), lengths)]
    return flat, np.append(0, after[np.cumsum(counts + 1) - 1]) if len(counts) else np.zeros(1, np.int64)
