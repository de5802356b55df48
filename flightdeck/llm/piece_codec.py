"""Exact SentencePiece BPE encoding by backtracking, and decoding.

A merge-type vocabulary turns a text into the one sequence of pieces that
repeated best-first merging gives. A sequence is that result exactly if every
two neighbours, merged again from their characters, come out as the same two
pieces. The encoder therefore walks the text with the longest piece at each
position, found for all positions by one Aho-Corasick pass, steps down to
shorter pieces where neighbours are incompatible, and goes back one piece where
none fits. A bitfield keeps the positions from which no way on was found, so no
position is tried twice.
"""

from __future__ import annotations

import re
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import WordCache, held, joined_ids, table, text_slices, vocabulary

SPACE = "▁"  # stands for a space inside pieces


class MergeEncoder:
    """Encodes text with a SentencePiece BPE model with byte fallback and identity normalisation."""

    def __init__(self, model_file: str):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(sp.get_piece_size())
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.text = {i: sp.id_to_piece(i) for i in plain}
        self.length = {i: len(piece) for i, piece in self.text.items()}
        self.ids = {piece: i for i, piece in self.text.items()}
        self.score = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = sp.eos_id()
        self.shorter = {i: next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None)
                        for i, p in self.text.items()}
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, (i, len(piece)))
        self.matcher.make_automaton()
        self.compatible: dict[int, bool] = WordCache(self._compatible, 500_000)  # by both ids in one number
        longer = [p for p in self.ids if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in longer):
            raise ValueError("pieces that go on after a space are not supported")
        # Text is cut where no piece can cross: before each word, around line breaks if no longer
        # piece holds one, and between a letter or digit and those marks that no piece has there.
        alone = "" if any("\n" in p for p in longer) else "\n"
        self.before_break = " \n" if alone else "\n"
        marks = re.escape("".join(m for m in ".,;:!?|&%$#*" if not any(re.search(rf"[^\W_]{re.escape(m)}", p) for p in longer)))
        plain_run = f"[^{SPACE}{alone}{marks}]+"
        lead, inner = (f"[{marks}]*", rf"(?:(?<![^\W_])[{marks}]+)?") if marks else ("", "")
        self.word = re.compile(f"(?=[^{alone}]){SPACE}*{lead}(?:{plain_run}{inner})*" + (f"|{alone}" if alone else ""))
        self.words = WordCache(lambda word: array("i", self.encode_word(word)).tobytes(), 300_000)

    def _compatible(self, pair: int) -> bool:
        """Merge both pieces' characters anew, best score first, leftmost first: does none cross between them?"""
        left, right = self.text[pair >> 32], self.text[pair & 0xFFFFFFFF]
        parts, between = [*left, *right], len(left) - 1  # between: the pair of parts on either side of the seam
        never = -float("inf")
        score = [self.score.get(a + b, never) for a, b in pairwise(parts)]
        while (best := max(score)) > never:
            at = score.index(best)
            if at == between:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del score[at]
            between -= at < between
            if at:
                score[at - 1] = self.score.get(parts[at - 1] + parts[at], never)
            if at < len(score):
                score[at] = self.score.get(parts[at] + parts[at + 1], never)
        return len(parts) == 2

    def encode_word(self, word: str) -> list[int]:
        size = len(word)
        longest: list[int | None] = [None] * (size + 1)
        for last, (piece, length) in self.matcher.iter(word):
            longest[last - length + 1] = piece  # ends come in ascending order, so the longest stays
        length, shorter, compatible = self.length, self.shorter, self.compatible
        failed = bytearray(size // 8 + 1)
        out: list[int] = []
        first = at = 0  # first: where the current run of known characters begins in out
        piece = longest[0]
        while at < size:
            if piece is None and longest[at] is None:  # a character of no piece: its bytes, and a fresh start
                out += [self.byte_ids[b] for b in word[at].encode()]
                at += 1
                first, piece = len(out), longest[at]
                continue
            before = out[-1] << 32 if len(out) > first else None
            while piece is not None:
                end = at + length[piece]
                if (before is None or compatible[before | piece]) and not failed[end >> 3] >> (end & 7) & 1:
                    break
                piece = shorter[piece]
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= length[piece]
            else:
                out.append(piece)
                at = end
                piece = longest[at]
        return out

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.word.findall(text)))

    def _after_space(self, chunk: str) -> bytes:
        return self._joined(chunk if chunk.startswith("\n") else SPACE + chunk)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as packed 32-bit integers, without an end id."""
        out = []
        for part in text_slices(texts):
            # Words are what stands between single spaces; a line break begins a word too, but not after a space.
            words = joined_ids(pc.split_pattern(pc.replace_substring(part, "\n", self.before_break), " "), self._after_space)
            other = pc.match_substring_regex(part, f"^$|^[ \n]|  | \n| $|{SPACE}").to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(other):
                text = part[i].as_py()
                words[i] = self._joined(SPACE + text.replace(" ", SPACE)) if text else b""
            out += words
        return out


def _encoder(model_file: str) -> MergeEncoder:
    return held(("pieces", model_file), lambda: MergeEncoder(model_file))


def _coded(batches, model_file: str):
    """Batches of doc_id and text as doc_id, ids and decoded text, a few megabytes of text at a time."""
    coder = _encoder(model_file)
    end = np.array([coder.end_id], np.int32).tobytes()
    for batch in batches:
        at = 0
        for texts in text_slices(batch["text"]):
            parts = [ids + end for ids in coder.encode(texts)]
            ends = np.cumsum([0, *map(len, parts)]) // 4
            values = np.frombuffer(b"".join(parts), np.int32)
            decoded = [coder.library.decode(values[a:b].tolist()) for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][at:at + len(texts)], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                 pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])
            at += len(texts)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, its token ids with the end id, and the text decoded from them.

    A null text is encoded as an empty one. Repeated rows stay; other input columns are left out.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _coded(batches, model_file), f"doc_id {doc_id}, ids array<int>, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again and return the digests of both."""
    return digests(encode_documents(table(spark, root, "documents"), vocabulary("piece_bpe_32k.model")))
