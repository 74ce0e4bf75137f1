"""Byte-pair encoding by speculation and verification, equal to the tokenizers library's result.

For each new word, greedy longest matches propose tokens. A proposal is right if no two
neighbours would have merged across their border while their own parts were built, and
that is checked for all neighbours of a batch at once. Only words that fail are merged
exactly, again all together. Spark hands whole documents to the tasks in Arrow batches.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

NEVER = np.iinfo(np.int64).max
# How byte-level vocabularies split text before merging; letters and digits by Unicode class.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Outside these ranges, Unicode versions may put a character into different classes.
UNSURE = regex.compile(r"[^\x00-ԯ‐-⁯぀-ヿ一-鿿가-힣]")
WHITE = "[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
BESIDE_SPACE = f" {WHITE}|{WHITE} "
REMEMBERED_PIECES = 300_000
# Words of more bytes are merged exactly at once.
LONG_WORD = 256


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """The merges of a byte-level vocabulary, as arrays that whole batches are looked up in.

    With ``end_of_word`` (as in ``</w>``), a word's last byte has a symbol of its own.
    """

    def __init__(self, model: dict) -> None:
        ids, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        to_byte = byte_characters()
        size = max(ids.values()) + 1
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right = (np.array([ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(left << 32 | right, kind="stable")
        self.keys, self.ranks, self.made = (left << 32 | right)[order], order, made[order]
        # What a token was merged from, and when; -1 for single bytes.
        self.left, self.right, self.born = (np.full(size, -1, np.int64) for _ in range(3))
        self.left[made], self.right[made], self.born[made] = left, right, np.arange(len(made))

        self.first = np.array([ids[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])], np.int64)
        self.last = np.array([ids[c + self.end] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])], np.int64)
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        spelled = {}
        for token, i in ids.items():
            ends = bool(self.end) and token.endswith(self.end)
            body = token.removesuffix(self.end) if ends else token
            if all(c in to_byte for c in body) and (self.born[i] >= 0 or len(body) == 1):
                spelled[i] = (bytes(to_byte[c] for c in body), ends)
        self.spelled = {i: b for i, (b, _) in spelled.items()}
        # Only tokens that merging really ends in may be proposed.
        tokens = list(spelled)
        for ends in {ends for _, ends in spelled.values()}:
            own = [i for i in tokens if spelled[i][1] == ends]
            symbols, words = self.symbols([spelled[i][0] for i in own], ends or not self.end)
            merged, words = self.merge(symbols, words)
            alone = np.bincount(words, minlength=len(own)) == 1
            start = np.searchsorted(words, np.arange(len(own)))
            for k in np.flatnonzero(alone & (merged[start] == own)):
                for proposed in ([self.final] if ends else [self.inner] if self.end else [self.inner, self.final]):
                    proposed[spelled[own[k]][0]] = own[k]
        self.grow_trie()

    def grow_trie(self) -> None:
        """The proposals as a tree of bytes, in arrays: step from a node by a byte, and the token there."""
        nodes: dict[bytes, int] = {b"": 0}
        for word in sorted({*self.inner, *self.final}):
            for k in range(1, len(word) + 1):
                nodes.setdefault(word[:k], len(nodes))
        steps = sorted((nodes[w[:-1]] << 8 | w[-1], n) for w, n in nodes.items() if w)
        self.steps, self.step_to = (np.array(x, np.int64) for x in zip(*steps, strict=True))
        self.token_at = np.array([[tokens.get(w, -1) for w in nodes] for tokens in (self.inner, self.final)], np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging ``a`` with ``b`` (NEVER if none) and the place of the merge."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), at

    def symbols(self, words: list[bytes], ended: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The words' bytes as symbols, and the number of the word that each belongs to."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words], np.int64)
        out = self.first[data]
        if ended and len(out):
            ends = np.cumsum(lengths)[lengths > 0] - 1
            out[ends] = self.last[data[ends]]
        return out, np.repeat(np.arange(len(words)), lengths)

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges exactly: in each word the lowest-ranked pair, at all its places, until none is left."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank, at = self.find(symbols[:-1], symbols[1:])
            rank[words[:-1] != words[1:]] = NEVER
            rank, at = np.append(rank, NEVER), np.append(at, 0)
            starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(words)]))
            ended = lowest == NEVER
            done.append((symbols[ended], words[ended]))
            hit = (rank == lowest) & ~ended
            # In a run such as "aaa", pairs overlap; every second one counts, from the left.
            places = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(np.r_[True, ~hit[:-1]], places, 0))
            hit &= (places - run_start) % 2 == 0
            symbols = np.where(hit, self.made[at], symbols)
            stays = ~ended & ~np.r_[False, hit[:-1]]
            symbols, words = symbols[stays], words[stays]
        if not done:
            return symbols, words
        symbols, words = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest match at each place from left to right, and the word that each token belongs to."""
        data = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int64)
        end = np.cumsum([len(w) for w in words], dtype=np.int64)
        at, word = np.r_[0, end[:-1]], np.arange(len(words))
        word, at, end = (x[at < end] for x in (word, at, end))
        node, token, after = np.zeros_like(at), np.full_like(at, -1), at.copy()
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(word):  # all words take a step at once
            key = node << 8 | data[at]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = (self.steps[step] == key) & (at < end)
            node, at = np.where(on, self.step_to[step], 0), at + on
            here = np.where(on, self.token_at[(at == end).astype(np.int64), node], -1)
            token, after = np.where(here >= 0, here, token), np.where(here >= 0, at, after)
            if not on.all():
                found.append((token[~on], word[~on]))
                at, token = np.where(on, at, after), np.where(on, token, -1)
                left = on | (at < end)
                word, at, end, node, token, after = (x[left] for x in (word, at, end, node, token, after))
        tokens, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each token of ``a``, followed by that of ``b``, stays as it is.

        It doesn't if a right end of the first and a left end of the second merge before
        either has been merged into its own token.
        """
        good = np.ones(len(a), bool)
        ends, until = a.copy(), np.full(len(a), NEVER)
        while (open_ := ends >= 0).any():
            begins, before = np.where(open_ & good, b, -1), np.full(len(b), NEVER)
            while (some := np.flatnonzero(begins >= 0)).size:
                rank, _ = self.find(ends[some], begins[some])
                good[some[(rank < until[some]) & (rank <= before[some]) & (rank < NEVER)]] = False
                before[some] = self.born[begins[some]]
                begins[some] = self.left[begins[some]]
            until = np.where(open_, self.born[ends], until)
            ends = np.where(open_ & good, self.right[ends], -1)
        return good

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids one after another, and the place at which each word's begin (and the end)."""
        short = [w if len(w) <= LONG_WORD else b"" for w in words]
        tokens, owner = self.propose(short)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, place = np.unique(tokens[inside] << 32 | tokens[inside + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[place]
        redo = np.array([len(w) > LONG_WORD for w in words], bool)
        redo[owner[inside[~good]]] = True
        merged, of = self.merge(*self.symbols([words[i] for i in np.flatnonzero(redo)]))
        right = ~redo[owner]
        tokens, owner = np.r_[tokens[right], merged], np.r_[owner[right], np.flatnonzero(redo)[of]]
        order = np.argsort(owner, kind="stable")
        return tokens[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


def take_runs(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[bounds[i]:bounds[i + 1]]`` for each i of ``which`` in a row, and their bounds there."""
    lengths = (bounds[1:] - bounds[:-1])[which]
    ends = np.r_[0, np.cumsum(lengths)]
    return values[np.repeat(bounds[:-1][which] - ends[:-1], lengths) + np.arange(ends[-1])], ends


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once while it is remembered."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and their bounds."""
        raise NotImplementedError

    def look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_pieces``, remembering up to a bounded number of pieces."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = [p for p in dict.fromkeys(pieces) if p not in self.known]
        if new:
            ids, bounds = self.encode_pieces(new)
            data, cuts = ids.astype("<u4").tobytes(), (bounds * 4).tolist()
            self.known.update(zip(new, [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], strict=True))
        runs = [self.known[p] for p in pieces]
        return np.frombuffer(b"".join(runs), "<u4"), np.r_[0, np.cumsum([len(r) // 4 for r in runs], dtype=np.int64)]


class ByteEncoder(PieceEncoder):
    """Encodes and decodes texts with a byte-level vocabulary in the tokenizers library's format."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        parts = json.loads(definition)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"] \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in parts["added_tokens"]):
            raise ValueError("only plain byte-level vocabularies are supported")
        self.merges, self.special = Merges(parts["model"]), special
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        spelled = self.merges.spelled | {i: t.encode() for t, i in special.items()}
        words = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes, self.byte_bounds = np.frombuffer(b"".join(words), np.uint8), np.r_[0, np.cumsum([len(w) for w in words])]

    def split(self, text: str) -> list[str]:
        if UNSURE.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Pieces with one space, at the start, stay apart when they are split in one string.
        plain = [i for i, p in enumerate(pieces) if len(p) > 1 and p.rfind(" ") == 0 and not p[-1].isspace()]
        row = "".join([pieces[i] for i in plain])
        if UNSURE.search(row) or any(name in row for name in self.special):
            plain, row = [], ""
        words = SPLIT.findall(row)
        counts = np.zeros(len(pieces), np.int64)
        counts[plain] = np.diff([*(i for i, w in enumerate(words) if w[0] == " "), len(words)])
        named: dict[int, int] = {}  # the places of special tokens among the words
        others = np.setdiff1d(np.arange(len(pieces)), plain)
        for i in others.tolist():
            before = len(words)
            for k, part in enumerate(self.special_pattern.split(pieces[i]) if self.special_pattern else [pieces[i]]):
                if k % 2:  # with one group in the pattern, every second part is a special token's name
                    named[len(words)] = self.special[part]
                    words.append("a")
                else:
                    words += self.split(part)
            counts[i] = len(words) - before
        ids, bounds = self.merges.encode([w.encode() for w in words])
        for place, token in named.items():
            ids[bounds[place]] = token
        order = np.r_[np.array(plain, np.int64), others]
        cuts = bounds[np.r_[0, np.cumsum(counts[order])]]
        return take_runs(ids, cuts, np.argsort(order))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's bounds; special tokens' names become their ids.

        A text can be cut before each space, unless another white space is beside it.
        """
        whole = pc.match_substring_regex(texts, BESIDE_SPACE)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds = cut.offsets.to_numpy().astype(np.int64)
        coded = cut.values.dictionary_encode()
        which, pieces = coded.indices.to_numpy().astype(np.int64), [" " + p for p in coded.dictionary.to_pylist()]
        # The first piece of a text, or a whole text, has no space before it.
        firsts = pc.if_else(whole, texts, cut.values.take(pa.array(bounds[:-1]))).to_pylist()
        which[bounds[:-1]] = np.arange(len(pieces), len(pieces) + len(firsts))
        ids, ends = take_runs(*self.look_up(pieces + firsts), which)
        return ids, ends[bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts; bytes that are no UTF-8 become replacement characters."""
        data, ends = take_runs(self.bytes, self.byte_bounds, ids)
        data, cuts = data.tobytes(), ends[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def in_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts of a few MB of text each, or one row if that is longer; null becomes empty."""
    texts = pc.fill_null(batch.column(column), "")
    batch = batch.set_column(column, batch.schema.field(column), texts)
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def binary_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each run of ids as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * 4).astype(np.int32).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the text's ``token_ids`` (little-endian unsigned 32-bit) and, decoded from them, ``decoded``.

    One row for each row of ``docs``, in which other columns and repeated rows play no part.
    A null text has no tokens, like an empty one. The vocabulary's file, a few MB at
    most, is read once; the tables made of it are sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(ByteEncoder(file.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for part in in_slices(batch, 1):
                ids, bounds = encoder.encode(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), binary_column(ids, bounds), pa.array(encoder.decode(ids, bounds), pa.string())],
                    names=["id", "token_ids", "decoded"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, token_ids binary, decoded string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema) \
        .withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
