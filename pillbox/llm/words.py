"""Token ids of whole texts from a tokenizer file that drops white space and never joins what it parts.

Each distinct run between white space is encoded once per Python process. Most runs are lower-case
words, perhaps with a full stop or comma behind: these need none of the tokenizer's preparation
and go straight to its model.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pillbox.llm.batches import byte_characters, ends_of, gathered

REMEMBERED = 1_000_000
TOGETHER = 2_000
ENDED = re.compile(r"(.*[^.,;:!?])([.,;:!?]+)", re.DOTALL)
# Words that tell whether a tokenizer treats letters as byte characters, ended by punctuation.
PROBES = ("a", "the", "straße", "naïve", "übermäßig", "привет", "漢字", "word.", "was,", "été!?")


class WordEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.specials = sorted((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items())
        self.clear()
        self.plain = [self._plain(p) for p in PROBES] == [self._whole([p])[0] for p in PROBES]
        both = "The QUICK Été Brown"
        self.lowers = self.tokenizer.encode(both, add_special_tokens=False).ids == self.tokenizer.encode(both.lower(), add_special_tokens=False).ids

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _plain(self, run: str) -> list[int] | None:
        """The ids of a lower-case word, with or without punctuation behind it; None for any other run."""
        if run.isalpha():
            if run.isascii():
                return [t.id for t in self.model.tokenize(run)] if run.islower() else None
            if run != run.lower() or not unicodedata.is_normalized("NFC", run):
                return None
            return [t.id for t in self.model.tokenize(run.encode().decode("latin-1").translate(self.characters))]
        parts = ENDED.fullmatch(run)
        if not parts or not parts[1].isalpha():
            return None
        word = self.known.get(parts[1])
        ids = self._plain(parts[1]) if word is None else self.ids[self.ends[word] : self.ends[word + 1]].tolist()
        return None if ids is None else [*ids, *(t.id for t in self.model.tokenize(parts[2]))]

    def _whole(self, runs: list[str]) -> list[list[int]]:
        """The ids of any runs. Many go through the tokenizer as one text, parted by a special token, which it never joins to its
        neighbours; where runs hold that token themselves, each goes alone."""
        mark, token = self.specials[0] if self.specials else (None, "")
        if mark is None or any(token in r for r in runs):
            return [e.ids for e in self.tokenizer.encode_batch(runs, add_special_tokens=False)]
        out = []
        for at in range(0, len(runs), TOGETHER):
            ids = self.tokenizer.encode(token.join(runs[at : at + TOGETHER]), add_special_tokens=False).ids
            cuts = [-1, *np.flatnonzero(np.array(ids) == mark).tolist(), len(ids)]
            out += [ids[a + 1 : b] for a, b in zip(cuts, cuts[1:])]
        return out

    def learn(self, runs: list[str]) -> None:
        found = [self._plain(r) if self.plain else None for r in runs]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self._whole([runs[i] for i in rest]) if rest else []):
            found[i] = ids
        self.known.update(zip(runs, range(len(self.known), len(self.known) + len(runs))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(f) for f in found])])
        self.ids = np.concatenate([self.ids, np.array([i for f in found for i in f], np.uint32)])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.clear()
        strings = pa.array(texts, pa.binary()).cast(pa.string())
        if self.lowers:
            lower = pc.ascii_lower(strings)
            # Special tokens count in their own spelling only.
            if not any(pc.any(pc.match_substring(lower, token.lower())).as_py() for _, token in self.specials):
                strings = lower
        split = pc.ascii_split_whitespace(strings)
        runs = split.flatten().dictionary_encode()
        words = runs.dictionary.to_pylist()
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.learn([words[i] for i in new])
        numbers = numbers[runs.indices.to_numpy()]
        ids = gathered(self.ids, self.ends[:-1], np.diff(self.ends), numbers)
        ends = ends_of(np.diff(self.ends)[numbers])[ends_of(split.value_lengths().to_numpy())]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


@cache
def encoder(path: str) -> WordEncoder:
    """Loaded once per Python process."""
    return WordEncoder(path)


def token_ids(texts: list[bytes], path: str) -> list[np.ndarray]:
    """The tokenizer's ids of each text."""
    return encoder(path).encode(texts)
