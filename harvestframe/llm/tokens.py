"""Exact token ids of whole texts at the speed of a table look-up.

A text is cut where every tokenizer of this family cuts it anyway, at the edges of white space,
and each distinct piece is encoded once by the ``tokenizers`` library and then looked up. The
concatenated ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from struct import pack

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from harvestframe.llm.common import worker_state

#: Unicode white space, as the split patterns of tokenizers see it.
SPACE = r"\t-\r \x85\xa0  -     　"

#: A piece keeps the one blank before it, for vocabularies that mark word starts with it.
PIECES_WITH_BLANK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: For vocabularies that drop white space.
PIECES = re.compile(f"[^{SPACE}]+")

#: One Latin word, which no split pattern cuts, and at most one mark, which all cut off.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")

#: Pieces that a worker remembers, about 100 MB; a fifth as many more for a while.
REMEMBERED = 500_000


def piece_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function from single pieces to their ids.

    Plain words go straight to the tokenizer's model, in the byte alphabet that it works on; this
    skips the normalising and splitting that would leave them as they are.
    """
    letters = " " + "".join(filter(str.isalpha, map(chr, range(256))))
    alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
    lower = tokenizer.normalizer and tokenizer.normalizer.normalize_str("A") == "a"
    table = {ord(c): "".join(s for s, _ in alphabet.pre_tokenize_str(c.lower() if lower else c))
             for c in letters}
    model = tokenizer.model.tokenize
    plain = PLAIN.fullmatch

    def encode(pieces: list[str]) -> list[bytes]:
        out: list[bytes] = []
        odd: list[int] = []
        for piece in pieces:
            word = plain(piece)
            if word:
                ids = [t.id for t in model(word[1].translate(table))]
                if word[2]:
                    ids += [t.id for t in model(word[2])]
                out.append(pack(f"<{len(ids)}I", *ids))
            else:
                odd.append(len(out))
                out.append(b"")
        whole = tokenizer.encode_batch_fast([pieces[i] for i in odd], add_special_tokens=False)
        for i, found in zip(odd, whole, strict=True):
            out[i] = pack(f"<{len(found.ids)}I", *found.ids)
        return out

    return encode


def encoder(path: str, keeps_space: bool) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit integers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def load() -> tuple:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return piece_encoder(tokenizer), {}, []

    encode_pieces, known, extra = worker_state(f"pieces of {path}", load)
    pieces = (PIECES_WITH_BLANK if keeps_space else PIECES).findall

    def encode(texts: list[str | None]) -> list[bytes]:
        out = []
        for i in range(0, len(texts), 256):
            cut = [pieces(t) if t else [] for t in texts[i:i + 256]]
            if len(extra) > REMEMBERED // 5:
                for piece in extra:
                    del known[piece]
                extra.clear()
            new = list(set().union(*cut).difference(known))
            room = max(0, REMEMBERED - len(known))
            known.update(zip(new, encode_pieces(new), strict=True))
            extra.extend(new[room:])
            out += [b"".join(map(known.__getitem__, text)) for text in cut]
        return out

    return encode
