"""Encode and decode with a SentencePiece BPE vocabulary, by a table of last tokens.

In BPE the beginning of an encoding is the encoding of that beginning, so every
prefix of a text has one last token. An automaton finds all vocabulary pieces
that end at a place; of these the last token is the one that BPE leaves
unmerged beside the last token of the text before it. Whether two pieces stay
apart is decided from how each was merged. With the table filled, the ids are
read off backwards. The work grows with the text's length, also without spaces.
"""

from __future__ import annotations

import codecs
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railboard.llm.byte_bpe import encoded_rows, digests_of_ids
from railboard.llm.text_units import UnitEncoder, ragged

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NEVER = float("inf")

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def last_merge(piece: str, time: dict[str, float]) -> tuple[str, str] | None:
    """The two halves that BPE joins last to form a piece; None if it never forms it."""
    parts = list(piece)
    while len(parts) > 2:
        first = min(range(len(parts) - 1), key=lambda i: time.get(parts[i] + parts[i + 1], NEVER))
        if parts[first] + parts[first + 1] not in time:
            return None
        parts[first : first + 2] = [parts[first] + parts[first + 1]]
    return parts[0], parts[1]


def joins_only_before(pieces: list[str]) -> bool:
    """Whether no piece reaches across where texts are cut: before spaces and line feeds, and between ASCII letters or digits and ``.,``."""
    pairs = {pair for piece in pieces for pair in pairwise(piece.replace(SPACE, " "))}
    return not any("\n" in (a, b) or (b == " " and a != " ") or (b in ".," and a.isascii() and a.isalnum()) for a, b in pairs)


class PieceBpe:
    """A BPE vocabulary with byte fallback, read from a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        normal, kinds = model.normalizer_spec, {p.type for p in model.pieces}
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix
                or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        self.size = len(model.pieces)
        self.text = [p.piece for p in model.pieces]
        time = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
        self.time, own = time, {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.of_byte = [0] * 256
        written = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.of_byte[int(p.piece[3:5], 16)] = i
            written.append({BYTE: lambda p=p: bytes([int(p.piece[3:5], 16)]), CONTROL: lambda: b"", UNKNOWN: lambda: " ⁇ ".encode()}.get(
                p.type, lambda p=p: p.piece.replace(SPACE, " ").encode())())
        self.token_bytes = np.frombuffer(b"".join(written), np.uint8)
        self.length = np.array([len(b) for b in written], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.control = np.array([p.type == CONTROL for p in model.pieces])
        self.decimals = np.array([str(i) for i in range(self.size)], object)

        # for each piece, the pieces at its right and left edge from the single character up to itself
        self.right: dict[int, list[int]] = {}
        self.left: dict[int, list[int]] = {}
        self.pieces = ahocorasick.Automaton()
        for piece in sorted(own, key=len):
            i, halves = own[piece], last_merge(piece, time) if len(piece) > 1 else (None, None)
            if halves is None or any(h is not None and own.get(h) not in self.right for h in halves):
                continue
            self.right[i] = [*self.right.get(own.get(halves[1]), []), i]
            self.left[i] = [*self.left.get(own.get(halves[0]), []), i]
            self.pieces.add_word(piece, (i, len(piece)))
        self.pieces.make_automaton()
        self.apart: dict[int, bool] = {}
        self.encoder = UnitEncoder(self.encode_units, spaces=b" \n", whole=None if joins_only_before(list(own)) else "")

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether BPE encodes the text of two pieces as just these two.

        Follows both inner edges through their merges in order of time, and
        looks for a merge across that comes first; of merges at the same time
        the one further left comes first.
        """
        text, time, lefts, rights = self.text, self.time, self.right[a], self.left[b]
        i = j = 0
        while True:
            across = time.get(text[lefts[i]] + text[rights[j]], NEVER)
            next_left = time[text[lefts[i + 1]]] if i + 1 < len(lefts) else NEVER
            next_right = time[text[rights[j + 1]]] if j + 1 < len(rights) else NEVER
            if across < NEVER and across < next_left and across <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def last_tokens(self, text: str) -> list[int]:
        """The last token of every prefix; -1 where it ends in a character that the vocabulary lacks."""
        last, apart, size = [-1] * len(text), self.apart, self.size
        for end, (piece, length) in self.pieces.iter(text):
            if last[end] >= 0:
                continue
            before = last[end - length] if end >= length else -1
            if before >= 0:
                pair = before * size + piece
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stay_apart(before, piece)
                if not fits:
                    continue
            last[end] = piece
        return last

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the units end to end, and their number for each unit."""
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        out, count = [], []
        for unit in units:
            unit = unit.replace(" ", SPACE)
            last, ids, at = self.last_tokens(unit), [], len(unit) - 1
            while at >= 0:
                piece = last[at]
                if piece < 0:
                    ids += [self.of_byte[b] for b in reversed(unit[at].encode("utf-8", "surrogatepass"))]
                    at -= 1
                else:
                    ids.append(piece)
                    at -= len(self.text[piece])
            out += reversed(ids)
            count.append(len(ids))
        return np.array(out, np.int32), np.array(count, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the bounds of each text's ids; null is empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        return self.encoder(pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in (" ", texts, "")))))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts first."""
        written = ids[~self.control[ids]]
        parts = [ids] if len(written) == len(ids) else np.split(ids, np.flatnonzero(self.control[ids]))
        text = "".join(self.token_bytes[ragged(self.begin[p], self.length[p])].tobytes().decode("utf-8", "each_byte") for p in parts)
        return text[1:] if len(written) and self.text[written[0]].startswith(SPACE) else text


@lru_cache(maxsize=1)
def load_pieces(path: str) -> PieceBpe:
    return PieceBpe(path)


def piece_ids(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ``ids`` of every row of ``docs(doc_id, text)``.

    Whole texts are encoded with the SentencePiece model file, without begin or
    end ids. Null and empty texts have no tokens. Repeated rows each get a row.
    """
    return encoded_rows(docs, vocabulary, load_pieces)


def piece_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """As ``piece_ids``, with SHA-256 digests of the decimal ids joined by commas and of the decoded text instead of the ids."""
    return digests_of_ids(docs, vocabulary, load_pieces)
