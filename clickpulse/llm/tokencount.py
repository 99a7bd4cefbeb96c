"""Token counts from a finite-state machine compiled from a byte-level BPE tokenizer.

The machine reads a text character by character. Each transition carries the change of the
token count, so the sum over a text is its number of tokens and no token is ever built. A
state stands for everything the past can still do to later tokens: the kind of the open word
and, for each byte at which a token that is still to end may have begun, the token before it
and the relative count. Pasts that agree on these have the same future, which keeps the machine
finite; transitions are compiled from the tokenizer when a text first needs them.

Texts are cut into chunks that run side by side, all one character further in each step. In
general a chunk maps every state it may be entered in to a count and a last state. White
space after a word leads to the same state from anywhere, so each chunk begins at such a
place: its map is then one constant, and the maps of a text compose by a prefix sum.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import pick

#: Characters in a chunk, about; and characters that a task holds as numbers at a time.
CHUNK = 512
STRETCH = 1 << 22
#: States after which the machine is compiled anew; bounds a task's memory.
MOST_STATES = 1 << 18
#: Characters with a column of their own; the last column leads to a dictionary for the rest.
COLUMNS = 128

_CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
_TURN = regex.compile(r"(?<=\S)\s")
_BIAS = 32
_FRESH = ((None, 0),)


class CountingMachine:
    """Counts the tokens of texts as the tokenizer of the file ``path`` would."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        vocabulary = json.loads(tokenizer.to_str())["model"]["vocab"]
        self.beginnings = {t[:i] for t in vocabulary for i in range(1, len(t))}
        self.longest = max(map(len, vocabulary))
        special = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(special)) if special else None
        self.columns = np.full(0x110000, COLUMNS - 1, np.uint8)
        self.columns[32:127] = np.arange(95)
        self.used_columns = 95
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.pasts: list[tuple[str, tuple]] = []
        self.rare: dict[tuple[int, int], int] = {}
        self.table = np.full((1 << 12, COLUMNS), -1, np.int32)
        self._state(("start",), "", _FRESH)

    def _state(self, key: tuple, open_text: str, history: tuple) -> int:
        """The number of the state ``key``, with one past that leads to it."""
        if key not in self.numbers:
            self.numbers[key] = len(self.pasts)
            self.pasts.append((open_text, history))
            if len(self.pasts) > len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        return self.numbers[key]

    def _history(self, word: str, known: tuple) -> tuple:
        """(last token, count) after each byte of ``word``; ``known`` covers its beginning."""
        more = []
        for end in range(len(known), len(word) + 1):
            tokens = self.model.tokenize(word[:end])
            more.append((tokens[-1].id, len(tokens)))
        return (*known, *more)

    def _step(self, state: int, char: str) -> int:
        """The transition from ``state`` over ``char``: next state and change of the count."""
        past, history = self.pasts[state]
        before = history[-1][1] + (past in ("'r", "'v", "'l"))
        words = self.split(past + char)
        text = (past + char)[words[-1][1][0]:]
        word = words[-1][0]
        grown = len(words) == 1 and past != "" and text not in _CONTRACTIONS
        history = self._history(word, history if grown else _FRESH)
        last = history[-1][1]
        change = last + sum(len(self.model.tokenize(w)) for w, _ in words[:-1]) - before
        if text in _CONTRACTIONS:
            target = self._state(("start",), "", _FRESH)
        elif text in ("r", "v", "l") and past == "'":
            target = self._state(("'" + text,), "'" + text, history)
        else:
            starts = [n for n in range(1, min(len(word), self.longest) + 1) if word[-n:] in self.beginnings]
            reach = max(starts, default=0)
            end = text[-1]
            kind = ("'" if text == "'" else end if end.isspace() else
                    "letter" if end.isalpha() else "number" if end.isnumeric() else "sign")
            window = tuple((history[-1 - n][0], history[-1 - n][1] - last) for n in (0, *starts))
            target = self._state((kind, word[len(word) - reach:], window), text, history)
        return target << 6 | change + _BIAS

    def _compiled(self, state: int, code: int) -> int:
        column = self.columns[code]
        if column == COLUMNS - 1 and self.used_columns < COLUMNS - 1:
            column = self.columns[code] = self.used_columns
            self.used_columns += 1
        if column < COLUMNS - 1:
            if self.table[state, column] < 0:
                step = self._step(state, chr(code))  # may enlarge the table
                self.table[state, column] = step
            return int(self.table[state, column])
        if (state, code) not in self.rare:
            self.rare[state, code] = self._step(state, chr(code))
        return self.rare[state, code]

    def _run(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Token counts of chunks, all advanced by one character in each step."""
        order = np.argsort(-lengths, kind="stable")
        at, sizes = starts[order], lengths[order]
        states, totals = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
        for k, n in enumerate(running.tolist()):
            here = codes[at[:n] + k]
            steps = self.table.ravel()[states[:n] * COLUMNS + self.columns[here]]
            for i in np.flatnonzero(steps < 0).tolist():
                steps[i] = self._compiled(int(states[i]), int(here[i]))
            states[:n] = steps >> 6
            totals[:n] += (steps & 63) - _BIAS
        out = np.empty_like(totals)
        out[order] = totals
        return out

    def _stretches(self, text: str):
        """The text between special tokens, in parts that begin where a word has ended."""
        for part in self.special.split(text) if self.special else [text]:
            start = 0
            while start < len(part):
                turn = _TURN.search(part, start + STRETCH) if len(part) - start > STRETCH else None
                end = turn.start() if turn else len(part)
                yield part[start:end]
                start = end

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; a null text has none."""
        totals = np.zeros(len(texts), np.int64)
        waiting: list[str] = []
        owners: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            if self.special and text:
                totals[i] += len(self.special.findall(text))
            for part in self._stretches(text or ""):
                waiting.append(part)
                owners.append(i)
                size += len(part)
                if size >= STRETCH:
                    np.add.at(totals, owners, self._count_parts(waiting))
                    waiting, owners, size = [], [], 0
        if waiting:
            np.add.at(totals, owners, self._count_parts(waiting))
        return totals

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        if len(self.pasts) > MOST_STATES:
            self._forget()
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        firsts = np.r_[0, np.cumsum([len(p) for p in parts])]
        white = (codes == 32) | (codes == 10)
        turns = np.flatnonzero(white[1:] & ~white[:-1] & (codes[:-1] > 32) & (codes[:-1] < 127)) + 1
        near = np.searchsorted(turns, np.arange(CHUNK, len(codes), CHUNK))
        starts = np.unique(np.r_[firsts[:-1], turns[near[near < len(turns)]]])
        sums = np.r_[0, np.cumsum(self._run(codes, starts, np.diff(np.r_[starts, len(codes)])))]
        return np.diff(sums[np.searchsorted(starts, firsts)])


_machines: dict[str, CountingMachine] = {}


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Columns (id, n_bytes, n_tokens, over_limit), one row per row of ``docs``.

    Counts are those of the byte-level tokenizer of the file ``tokenizer_path`` without added
    begin or end tokens; special tokens written out in a text count as one each. A null text
    counts as an empty one. Texts in scripts with very many characters are counted by a
    dictionary and take longer.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if tokenizer_path not in _machines:
            _machines[tokenizer_path] = CountingMachine(tokenizer_path)
        return pa.array(_machines[tokenizer_path].count(texts.to_pylist()))

    return (pick(docs, id=id_col, text=text_col)
            .select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                    count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
