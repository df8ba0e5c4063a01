"""Exact token counts at every prefix of a text, by dynamic programming over its pieces.

A byte-pair tokenizer first splits a text into pieces and never merges across
them. Within a piece, the last token of each prefix follows from those of
shorter prefixes: it is the one token that ends there and that the merge rules
leave next to the last token before it. So one pass gives the count at every
prefix, and the counts of a whole text are running sums over its pieces. Pieces
repeat, so their tables are kept and looked up.

With the counts of all prefixes at hand, questions such as "how many tokens are
in the first n characters" or "where does a budget of 512 tokens end" need no
further encoding. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LIMIT = 512
#: Pieces whose tables a task keeps before it starts anew.
KEPT_PIECES = 400_000

#: How byte-level tokenizers split text into pieces, with Unicode's notion of white space.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The letter that stands for each byte in such a vocabulary: printable ones stand for themselves, others follow from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}


class PrefixCounter:
    """Token counts of prefixes under one byte-level byte-pair tokenizer, given as the text of its JSON file."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.split = PIECE.findall
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = set(self.tokenizer.get_vocab(with_added_tokens=False))
        self.endings = {t[i:] for t in self.vocabulary for i in range(len(t))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, list[int]] = {}

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` as two tokens."""
        if len(self.pairs) > KEPT_PIECES:
            self.pairs.clear()
        fits = self.pairs[left, right] = [t.value for t in self.merge(left + right)] == [left, right]
        return fits

    def piece(self, piece: str) -> list[int]:
        """Token counts of the prefixes of one piece, byte by byte, the empty one first."""
        counts = self.pieces.get(piece)
        if counts is not None:
            return counts
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        letters = piece.encode().decode("latin-1").translate(LETTERS)
        vocabulary, endings, pairs = self.vocabulary, self.endings, self.pairs
        counts, last = [0], [""]
        for end in range(1, len(letters) + 1):
            for start in range(end - 1, -1, -1):
                token = letters[start:end]
                if token in vocabulary:
                    fits = not start or pairs.get((last[start], token))
                    if fits is None:
                        fits = self._adjacent(last[start], token)
                    if fits:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
                elif token not in endings:
                    raise ValueError(f"no tokens for {piece!r}")
        self.pieces[piece] = counts
        return counts

    def _segments(self, text: str) -> Iterator[tuple[str, bool]]:
        """Ordinary stretches of ``text`` and the special tokens between them."""
        at = 0
        while True:
            found = min(((i, s) for s in self.special if (i := text.find(s, at)) >= 0), default=None)
            yield text[at : found[0]] if found else text[at:], False
            if not found:
                return
            yield found[1], True
            at = found[0] + len(found[1])

    def table(self, text: str) -> tuple[list[int], list[int]]:
        """Where each piece of ``text`` ends, in characters, and the token count up to there."""
        ends, counts, base = [], [], 0
        for segment, special in self._segments(text):
            if special:
                ends.append(base + len(segment))
                counts.append(1)
            elif segment:
                pieces = self.split(segment)
                ends.extend(accumulate(map(len, pieces), initial=base))
                ends.pop(-len(pieces) - 1)
                known = self.pieces.get
                counts.extend((known(piece) or self.piece(piece))[-1] for piece in pieces)
            base += len(segment)
        return ends, list(accumulate(counts))

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        total = 0
        for segment, special in self._segments(text):
            total += 1 if special else sum(self.piece(piece)[-1] for piece in self.split(segment)) if segment else 0
        return total

    def at(self, text: str, table: tuple[list[int], list[int]], end: int) -> int:
        """Tokens of ``text[:end]``, from the table of the whole text.

        A cut can change how the characters just before it are split (a run of
        blanks, a shortened contraction), so the last pieces are looked up again.
        """
        ends, counts = table
        whole = int(np.searchsorted(ends, end, side="right"))
        while whole and (text[ends[whole - 1] - 1].isspace() or text[ends[whole - 1] - 1] == ">"):
            whole -= 1
        begin = ends[whole - 1] if whole else 0
        return (counts[whole - 1] if whole else 0) + self.count(text[begin:end])


@lru_cache(maxsize=1)
def counter_for(definition: str) -> PrefixCounter:
    """The counter of this process, which keeps its tables from task to task."""
    return PrefixCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, limit_end) for every row of ``docs``.

    ``limit_end`` is the number of characters up to the last piece that ends
    within ``limit`` tokens. The tokenizer file is read here and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = counter_for(definition.value)
        for texts in parts:
            rows = []
            for text in texts:
                ends, counts = counter.table(text or "")
                within = int(np.searchsorted(counts, limit, side="right"))
                rows.append((counts[-1] if counts else 0, ends[within - 1] if within else 0))
            yield pd.DataFrame(rows, columns=["n", "end"])

    tokens = F.pandas_udf(counted, "n long, end long")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), tokens(F.col("text")).alias("t")).select(
        "doc_id", "n_bytes", F.col("t.n").alias("n_tokens"), (F.col("t.n") > limit).alias("over_limit"), F.col("t.end").alias("limit_end")
    )
