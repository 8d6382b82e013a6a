"""Exact token counts of whole texts by a finite-state transducer compiled from a piece vocabulary.

A byte-pair tokenizer with piece scores repeatedly joins the adjacent pieces of the best score.  Its result has a
local test: a sequence of pieces is the tokenization of its text exactly when each piece and each pair of neighbours
is the tokenization of its own text.  So the last piece of every prefix is decided from the prefixes
before it, as far back as the longest piece, and reading a character is a transition of
a deterministic transducer that emits by how many tokens the count changes.  States and
transitions are compiled when a text first needs them.

No piece holds a space mark after another character, so the transducer returns to its start at
every word.  The map that a chunk of text applies to the state is therefore short: the
characters before the chunk's first word start, the tokens of its whole words, and the open last word.
These maps compose associatively; a long text is cut into chunks, mapped, and composed in a balanced scan.

Edge cases: null and empty texts have no bytes and no tokens; characters outside the
vocabulary count as their UTF-8 bytes; texts such as ``<s>`` are ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import small_slices
from ledgerlens.llm.worker_cache import kept_in_worker

SPACE = "▁"
CHUNK_CHARACTERS = 1 << 16
MOST_STATES = 1 << 17
MOST_WORDS = 1 << 19
LONG_WORD = 64
NEVER, ALWAYS = float("-inf"), float("inf")
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


class Part(NamedTuple):
    """What a chunk does to the count: its text before the first word start, the tokens of its whole words, its open last word (None: no word starts here)."""

    head: str
    tokens: int
    tail: str | None


class Transducer:
    def __init__(self, scores: dict[str, float]):
        """``scores``: the score of every ordinary piece; the higher score is joined first."""
        if any(SPACE in x.lstrip(SPACE) for x in scores):
            raise ValueError("a piece spans a word start; words can't be counted on their own")
        self.scores = scores
        self.children: list[dict[str, int]] = [{}]
        self.piece: list[str | None] = [None]
        self.halves: dict[str, tuple[str, str]] = {}
        for text in scores:
            parts, halves = self.join(text)
            if parts == [text]:  # a piece that its own text isn't tokenized to is never produced
                self.halves[text] = halves
                node = 0
                for c in text:
                    node = self.children[node].setdefault(c, len(self.children))
                    if node == len(self.children):
                        self.children.append({})
                        self.piece.append(None)
                self.piece[node] = text
        self.words: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, "", 0),)
        self.states, self.known, self.moves = [start], {start: 0}, [{}]

    def join(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Tokenize a short text by the definition: join the best adjacent pair until none is a piece; also the last pair joined."""
        parts, pair = list(text), ("", "")
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == NEVER:
                break
            pair = parts[-at], parts[1 - at]
            parts[-at : 2 - at] = ["".join(pair)]
        return parts, pair

    def fits(self, a: str, b: str) -> bool:
        """Whether the text of two pieces is tokenized to just these two.

        Goes back in time over the pieces that once met at the border. Two of them would have been joined
        if that came before either became part of a longer piece; of equal scores, the left pair is joined first.
        """
        scores, halves = self.scores, self.halves
        a_ends = b_ends = NEVER
        while True:
            across = scores.get(a + b, NEVER)
            if across > a_ends and across >= b_ends and across > NEVER:
                return False
            a_began = scores[a] if len(a) > 1 else ALWAYS
            b_began = scores[b] if len(b) > 1 else ALWAYS
            if a_began == b_began == ALWAYS:
                return True
            if b_began <= a_began:
                b, b_ends = halves[b][0], b_began
            else:
                a, a_ends = halves[a][1], a_began

    def move(self, state: int, c: str) -> tuple[int, int]:
        """Compile one transition: (next state, change of the token count).

        A state holds, for each place from which a piece may still run on, where in the
        piece trie it stands, the last piece before that place, and how many tokens the text has since gained.
        """
        last, change, going = None, 0, []
        for node, before, gained in self.states[state]:
            child = self.children[node].get(c)
            if child is None:
                continue
            text = self.piece[child]
            if text is not None and last is None and (not before or self.fits(before, text)):
                last, change = text, 1 - gained
            if self.children[child]:
                going.append((child, before, gained))
        if last is None:
            last, change = c, len(c.encode())
        new = (*((node, before, gained + change) for node, before, gained in going), (0, last, 0))
        to = self.known.get(new)
        if to is None:
            to = self.known[new] = len(self.states)
            self.states.append(new)
            self.moves.append({})
        self.moves[state][c] = to, change
        return to, change

    def word(self, text: str) -> int:
        """Tokens of one word with its leading space marks."""
        n = self.words.get(text)
        if n is None:
            if len(self.states) > MOST_STATES:
                self.reset()
            state = n = 0
            for c in text:
                state, change = self.moves[state].get(c) or self.move(state, c)
                n += change
                if len(self.states) > 2 * MOST_STATES:  # within one very long word: keep only the present state
                    now = self.states[state]
                    self.reset()
                    self.states.append(now)
                    self.known[now] = state = 1
                    self.moves.append({})
            if len(text) <= LONG_WORD:
                if len(self.words) >= MOST_WORDS:
                    self.words.clear()
                self.words[text] = n
        return n

    def part(self, chunk: str) -> Part:
        at = chunk.find(SPACE)
        if at < 0:
            return Part(chunk, 0, None)
        words = WORDS.findall(chunk, at)
        tail = words.pop()
        known = self.words.get
        return Part(chunk[:at], sum(known(w) or self.word(w) for w in words), tail)

    def compose(self, a: Part, b: Part) -> Part:
        if b.tail is None:
            return Part(a.head + b.head, a.tokens, None) if a.tail is None else Part(a.head, a.tokens, a.tail + b.head)
        if a.tail is None:
            return Part(a.head + b.head, b.tokens, b.tail)
        return Part(a.head, a.tokens + self.word(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        parts = [self.part(x) for x in chunks(text)]
        while len(parts) > 1:
            parts = [self.compose(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0].tokens + self.word(parts[0].tail)


def chunks(text: str) -> Iterator[str]:
    """Chunks of about the same length, none cut within a run of space marks."""
    low = 0
    while low < len(text):
        high = low + CHUNK_CHARACTERS
        while high < len(text) and text[high] == SPACE == text[high - 1]:
            high += 1
        yield text[low:high]
        low = high


def piece_transducer(model_file: str) -> Transducer:
    """The transducer of a sentencepiece model that joins pieces by score and leaves the text as it is."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_unknown, model.is_control, model.is_byte, model.is_unused)
    return Transducer({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)})


def _counter(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = kept_in_worker(piece_transducer, model_file).count
        for batch in small_slices(batches, "text"):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array([count(x) for x in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(documents: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row, in one pass without a shuffle.

    ``model_file`` is a path at which every executor finds the sentencepiece model.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_counter(model_file), f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
