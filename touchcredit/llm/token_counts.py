"""Token counts of whole texts, from a tokenizer compiled to a finite-state transducer.

A byte-pair tokenizer is run as a deterministic machine over bytes. A state holds
the places where the token now being read may have begun, with the token before each
of them; a transition says how many tokens the next byte adds to the count, which may
be less than none. Transitions are worked out once, when a text first needs them.

The distinct words of many texts are read side by side, a byte of each at a time. A
long word is cut into pieces. Each piece maps the state in which it is entered to the
one in which it is left and to a count, and these maps are composed by doubling, as in
a parallel prefix scan, so no step waits for the whole word before it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from touchcredit.llm.common import byte_characters
from touchcredit.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A document with more tokens is marked as over the limit.
TOKEN_LIMIT = 1024
#: Characters of text that are counted together; a longer text goes alone.
SLICE_CHARS = 500_000
#: Longer words are cut into pieces of so many bytes.
PIECE_BYTES = 64
#: Pieces that are read side by side.
PIECES = 8192
#: States kept from one group of pieces to the next; beyond, they are worked out anew.
KEPT_STATES = 200_000

UNKNOWN, LETTER, NUMBER, OTHER, BLANK, EDGE = range(6)
#: The state before a word's first byte: a token may begin here, with none before it.
WORD_START = ((0, -1, 0),)


class TokenTransducer:
    """Counts the tokens of a byte-level BPE file; states are compiled when needed.

    Tokens are numbered by age: the 256 bytes first, then one for each merge.
    """

    def __init__(self, spec: str):
        file = json.loads(spec)
        model, splitter = file["model"], file["pre_tokenizer"]
        plain = splitter["type"] == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        special = [t["content"] for t in file["added_tokens"]]
        odd = any(t[k] for t in file["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
        if model["type"] != "BPE" or not plain or file["normalizer"] or odd or any(model.get(k) for k in ("ignore_merges", "dropout", "end_of_word_suffix", "continuing_subword_prefix")):
            raise ValueError("only plain byte-level BPE without a normalizer is supported")
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.splitter = ByteLevel(add_prefix_space=False)
        self.kinds = np.zeros(0x110000, np.uint8)

        names = {c: b for b, c in enumerate(byte_characters())}
        texts = [bytes([b]) for b in range(256)]
        numbers = {c: b for c, b in names.items()}
        self.parts: list[tuple[int, int]] = [(-1, -1)] * 256
        self.merges: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = numbers[left], numbers[right]
            numbers[left + right] = self.merges[pair] = len(texts)
            self.parts.append(pair)
            texts.append(texts[pair[0]] + texts[pair[1]])

        # A trie of all tokens: (node, byte) to node. Only tokens that their own text is
        # encoded to can ever appear.
        self.trie: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        whole = [True] * 256
        for token, text in enumerate(texts):
            if token >= 256:
                left, right = self.parts[token]
                whole.append(whole[left] and whole[right] and not self._merges_across(left, right, token))
            if whole[token]:
                node = 0
                for byte in text:
                    node = self.trie.setdefault(node << 8 | byte, len(self.trie) + 1)
                self.token_at[node] = token
        self.inner = {key >> 8 for key in self.trie}
        self.together: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drops all compiled states."""
        self.states, self.numbers = [], {}
        self.keys = np.array([np.iinfo(np.int64).max])
        self.moves = np.zeros(1, np.int64)

    def _merges_across(self, left: int, right: int, before: int) -> bool:
        """Whether a merge older than ``before`` joins the end of one token to the
        start of the next, before both are complete."""
        a, a_gone = left, before
        while a >= 0:
            b, b_gone = right, before
            while b >= 0:
                # Equal neighbours merge from the left, so on the right a tie is lost.
                merge = self.merges.get((a, b), before)
                if merge < a_gone and merge <= b_gone:
                    return True
                b_gone, b = b, self.parts[b][0]
            a_gone, a = a, self.parts[a][1]
        return False

    def _follow(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """The state after one more byte, and how many tokens it adds."""
        reached = [(node, before, count) for at, before, count in state if (node := self.trie.get(at << 8 | byte))]
        for node, before, count in reached:
            token = self.token_at.get(node)
            if token is None:
                continue
            if before >= 0 and (before, token) not in self.together:
                self.together[before, token] = not self._merges_across(before, token, len(self.parts))
            if before < 0 or self.together[before, token]:
                added = count + 1  # no other place to begin gives a valid last token
                break
        return ((0, token, 0), *((n, b, c - added) for n, b, c in reached if n in self.inner)), added

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _step(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more byte each, and the tokens that these add."""
        keys = states << 8 | letters
        at = np.searchsorted(self.keys, keys)
        missing = np.unique(keys[self.keys[at] != keys])
        if len(missing):
            found = [self._follow(self.states[key >> 8], key & 255) for key in missing.tolist()]
            place = np.searchsorted(self.keys, missing)
            self.keys = np.insert(self.keys, place, missing)
            self.moves = np.insert(self.moves, place, [self._number(state) << 8 | added + 128 for state, added in found])
            at = np.searchsorted(self.keys, keys)
        moves = self.moves[at]
        return moves >> 8, (moves & 255) - 128

    def _read(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, entries: list[tuple] | tuple, ends_matter: np.ndarray) -> tuple[dict[int, tuple], np.ndarray]:
        """The tokens that each piece of ``data`` adds when entered in its state (or all
        in the same), and the states in which those end where that matters."""
        exits, counts = {}, np.zeros(len(starts), np.int64)
        by_size = np.argsort(-sizes, kind="stable")
        for first in range(0, len(starts), PIECES):
            if len(self.states) > KEPT_STATES:
                self.forget()
            these = by_size[first : first + PIECES]
            alike = isinstance(entries, tuple)
            states = np.full(len(these), self._number(entries)) if alike else np.array([self._number(entries[k]) for k in these])
            left, at = sizes[these], starts[these]
            for k in range(left[0]):
                going = np.searchsorted(-left, -k, "left")  # the pieces of more than k bytes
                states[:going], added = self._step(states[:going], data[at[:going] + k])
                counts[these[:going]] += added
            matter = ends_matter[these]
            exits |= {k: self.states[state] for k, state in zip(these[matter].tolist(), states[matter].tolist())}
        return exits, counts

    def count_words(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """How many tokens each word has."""
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        pieces = -(-np.diff(ends) // PIECE_BYTES)
        firsts = np.cumsum(pieces) - pieces
        word = np.repeat(np.arange(len(words)), pieces)
        starts = ends[word] + (np.arange(len(word)) - firsts[word]) * PIECE_BYTES
        sizes = np.minimum(ends[word + 1] - starts, PIECE_BYTES)
        goes_on = np.r_[word[1:] == word[:-1], False]

        # Read every piece as if a word began there, then in each state that the piece
        # before it was found to end in, until no new ones turn up.
        exits, counts = self._read(data, starts, sizes, WORD_START, goes_on)
        totals, piece_of = [counts], np.arange(len(word))
        maps: dict[tuple[int, tuple], int] = {}
        onward: dict[int, tuple[int, tuple]] = {}
        known = 0
        while exits:
            onward |= {known + k: (int(piece_of[k]) + 1, state) for k, state in exits.items()}
            known += len(piece_of)
            wanted = list({key: None for k in exits if (key := onward[known - len(piece_of) + k]) not in maps})
            maps |= {key: known + k for k, key in enumerate(wanted)}
            piece_of = np.array([piece for piece, _ in wanted], np.int64)
            exits, counts = self._read(data, starts[piece_of], sizes[piece_of], [entry for _, entry in wanted], goes_on[piece_of])
            totals.append(counts)

        # Compose the maps: each round doubles the pieces that a total covers.
        total = np.concatenate([*totals, [0]])
        after = np.full(len(total), len(total) - 1)
        after[list(onward)] = [maps[key] for key in onward.values()]
        while (after != len(total) - 1).any():
            total, after = total + total[after], after[after]
        return total[firsts]

    def _kinds(self, characters: np.ndarray) -> np.ndarray:
        """The kind of each character, as the library's own splitter sees it."""
        kinds = self.kinds[characters]
        if not kinds.all():
            for code in np.unique(characters[kinds == UNKNOWN]).tolist():
                alike = [len(self.splitter.pre_tokenize_str(c + chr(code))) == 1 for c in "a1!"]
                self.kinds[code] = [*alike, True].index(True) + LETTER
            kinds = self.kinds[characters]
        return kinds

    def _words(self, parts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The words of all parts, and which of them is each part's first. Words are runs
        of one kind of characters, with one space before; English endings such as 's
        are words too. No part may be empty."""
        joined = "".join(parts)
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self._kinds(characters)
        ends = np.cumsum([len(p) for p in parts])
        firsts = np.r_[0, ends[:-1]]
        before, after = np.r_[EDGE, kinds[:-1]], np.r_[kinds[1:], EDGE]
        before[firsts] = after[ends - 1] = EDGE
        spaced = np.r_[False, characters[:-1] == ord(" ")] & (before != EDGE)
        # Of white space before a word, the last character stands apart.
        starts = np.where(kinds == BLANK, (before != BLANK) | (after < BLANK), (before != kinds) & ~spaced)

        quotes = np.flatnonzero((characters == ord("'")) & starts & (after == LETTER))
        room = np.r_[characters, 0, 0]
        one, two = room[quotes + 1], np.where(np.r_[after, EDGE][quotes + 1] == LETTER, room[quotes + 2], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
        starts[quotes[short | long] + 1] = False
        over = np.r_[quotes[short] + 2, quotes[long] + 3]
        starts[over[over < len(starts)]] = True

        widths = 1 + (characters >= 0x80) + (characters >= 0x800) + (characters >= 0x10000).astype(np.int64)
        offsets = np.r_[(np.cumsum(widths) - widths)[starts], widths.sum()]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
        return words, (np.cumsum(starts) - 1)[firsts]

    def count(self, texts: list[str]) -> np.ndarray:
        """How many tokens each text has; a special token spelled out in it is one."""
        counts = np.zeros(len(texts), np.int64)
        parts, of = [], []
        for k, text in enumerate(texts):
            split = self.special.split(text) if self.special else [text]
            counts[k] = len(split) - 1
            parts += filter(None, split)
            of += [k] * (len(parts) - len(of))
        if parts:
            words, firsts = self._words(parts)
            distinct = words.dictionary_encode()
            each = self.count_words(distinct.dictionary)[distinct.indices.to_numpy()]
            np.add.at(counts, of, np.add.reduceat(each, firsts))
        return counts


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in groups of about SLICE_CHARS characters each."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_CHARS, "right")))
        yield texts.slice(start, end - start)
        start = end


def token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_bytes and n_tokens of the whole text.

    Counts are those of the ``tokenizers`` library for a byte-level BPE file, without
    added special tokens; special tokens spelled out in a text count as one each. Null
    and empty texts have no tokens. Each row is counted by itself, so repeated rows get
    equal counts. Other columns are ignored; an empty table gives no rows. The file, a
    few MB, is read by the driver; by default it lies in $TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        transducer = TokenTransducer(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [transducer.count([t or "" for t in texts.to_pylist()]) for texts in _slices(batch["text"])]
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_bytes": sizes, "n_tokens": np.concatenate(counts or [np.zeros(0, np.int64)])})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tokens of every document, and whether they go over the limit."""
    counted = token_counts(read_table(spark, base_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
