"""Public tokenizer files in tasks: whole texts as token ids.

A text can be cut where its tokenizer never joins the characters on both sides, such as
before the blank behind a word. The library then finds the ids of each distinct piece once.
"""

from __future__ import annotations

import os
import posixpath

import numpy as np

from telcoforge.llm.blocks import IS_SPACE, Block, PieceValues, once_per_process

#: Where the tokenizer files lie unless a path is given.
FOLDER_VARIABLE = "TOKENIZER_DIR"


_BYTES = np.arange(256)
#: By byte, bits for: 1 no ASCII white space or control; 2 blank or line feed; 4 one of .,;:!?; 8 ASCII letter.
_KIND = (
    ((_BYTES > 32) & (_BYTES != 127)) * 1
    + np.isin(_BYTES, [10, 32]) * 2
    + np.isin(_BYTES, list(b".,;:!?")) * 4
    + (((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)) * 8
).astype(np.uint8)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return posixpath.join(folder or os.environ[FOLDER_VARIABLE], name)


def byte_level_cuts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Pieces for a byte-level BPE, which splits texts into words, numbers, signs and white space first.

    Cuts lie before a blank or line feed after a character that isn't white space,
    and between an ASCII letter and one of ``.,;:!?``. Characters that could be white
    space outside ASCII (those that begin with the bytes C2, E1, E2 or E3) are not
    cut behind.
    """
    data, n = block.data, len(block.data)
    cut = np.zeros(n + 1, bool)
    if n > 1:
        kind = _KIND[data]
        solid = (kind & 1) > 0
        solid[1:] &= ~((data[:-1] == 0xC2) & (data[1:] >= 0x80))
        if n > 2:
            solid[2:] &= ~((data[:-2] - np.uint8(0xE1) < 3) & (data[2:] >= 0x80))
        cut[1:n] = (solid[:-1] & ((kind[1:] & 2) > 0)) | ((kind[:-1] & kind[1:] << 1 & 8) > 0)
    return _between(block, cut)


def _between(block: Block, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cut[block.offsets] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


def _byte_signs() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: itself, or one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def byte_level_ids(path: str) -> PieceValues:
    """Ids of pieces by the tokenizers library, without added special tokens.

    A piece that is a word (letters, perhaps behind one blank) is not split any
    further, so it goes straight to the tokenizer's BPE model, many to a call.
    """

    def make() -> PieceValues:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        words = Tokenizer(tokenizer.model)
        words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        signs = _byte_signs()

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            plain = np.fromiter(((p[1:] if p[0] == " " else p).isalpha() for p in pieces), bool, len(pieces))
            lengths = np.zeros(len(pieces), np.int64)
            found = {}
            for is_word, where in ((True, np.flatnonzero(plain)), (False, np.flatnonzero(~plain))):
                ids = []
                if is_word:
                    for i in range(0, len(where), 2000):
                        some = where[i : i + 2000]
                        text = "\n".join([pieces[k].encode().decode("latin-1").translate(signs) for k in some.tolist()])
                        one = words.encode(text, add_special_tokens=False)
                        ids.append(np.array(one.ids, np.int32))
                        lengths[some] = np.bincount(np.array(one.word_ids), minlength=len(some))
                elif len(where):
                    all_ids = [x.ids for x in tokenizer.encode_batch_fast([pieces[k] for k in where.tolist()], add_special_tokens=False)]
                    lengths[where] = [len(x) for x in all_ids]
                    ids = [np.array([x for one in all_ids for x in one], np.int32)]
                found[is_word] = np.concatenate([np.zeros(0, np.int32), *ids])
            flat = np.zeros(int(lengths.sum()), np.int32)
            of_word = np.repeat(plain, lengths)
            flat[of_word], flat[~of_word] = found[True], found[False]
            return flat, lengths

        return PieceValues(encode)

    return once_per_process(f"ids of {path}", make)


class PieceModel:
    """A SentencePiece BPE model whose pieces are encoded alone, without the blank that it sets before a text.

    For use on blocks where ``with_leading_blanks`` has set that blank. The model
    must leave texts as they are (identity normalisation, white space kept) and
    have no piece with a blank behind another character.
    """

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model must keep texts as they are and set a blank before them")
        if any("▁" in p.piece.lstrip("▁") for p in model.pieces):
            raise ValueError("the model has pieces that go on behind a blank")
        rules.add_dummy_prefix = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.words = {p.piece for p in model.pieces if p.type == p.NORMAL}
        self.is_byte = np.array([p.type == p.BYTE for p in model.pieces])
        #: Whether a piece has the second character right behind the first, for ASCII; a blank stands for its sign.
        self.joined = np.ones((256, 256), bool)
        self.joined[:128, :128] = False
        for word in self.words:
            near = word.replace("▁", " ").encode()
            for a, b in zip(near, near[1:]):
                self.joined[a, b] = True

    def cuts(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Cut a block where no piece of the model could join the characters on both sides."""
        data, n = block.data, len(block.data)
        cut = np.zeros(n + 1, bool)
        if n > 1:
            sign = np.zeros(n, bool)
            sign[2:] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
            cut[1:n] = ~self.joined.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
            cut[1:n] |= (data[1:] == 32) & (data[:-1] >= 0x80) & ~sign[:-1]
        return _between(block, cut)


def piece_model(path: str) -> PieceModel:
    return once_per_process(f"model {path}", lambda: PieceModel(path))


def piece_ids(path: str) -> PieceValues:
    """Ids of pieces by the sentencepiece library, without begin or end."""

    def make() -> PieceValues:
        library = piece_model(path).library

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = library.encode(pieces, num_threads=1)
            return np.array([x for one in ids for x in one], np.int32), np.array([len(x) for x in ids], np.int64)

        return PieceValues(encode)

    return once_per_process(f"ids of {path}", make)


def with_leading_blanks(block: Block) -> Block:
    """The block with one blank before each text that isn't empty."""
    filled = np.diff(block.offsets) > 0
    moved = np.concatenate([[0], np.cumsum(filled)])
    return Block(block.rows, np.insert(block.data, block.offsets[:-1][filled], 32), block.offsets + moved)


def word_cuts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Pieces for a vocabulary that drops white space: the runs between blanks and controls, cut before ``.,;:!?`` behind an ASCII letter."""
    data, n = block.data, len(block.data)
    inside = ~IS_SPACE[data]
    starts, ends = block.pieces(inside)
    if n > 1:
        kind = _KIND[data]
        signs = np.flatnonzero((kind[:-1] & kind[1:] << 1 & 8) > 0) + 1
        # No document ends inside a word and its sign, unless the sign begins the next one, which is an end already.
        signs = np.setdiff1d(signs, starts, assume_unique=True)
        starts, ends = np.sort(np.concatenate([starts, signs])), np.sort(np.concatenate([ends, signs]))
    return starts, ends


def word_ids(path: str) -> PieceValues:
    """Ids of pieces by the tokenizers library, for a lower-casing vocabulary with word ends.

    A piece of letters up to U+00FF is one word and goes straight to the BPE
    model in lower case, many to a call; the library splits the others itself.
    """

    def make() -> PieceValues:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        words = Tokenizer(tokenizer.model)
        words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        signs = _byte_signs()

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found: list[list[int]] = [[]] * len(pieces)
            plain = [k for k, p in enumerate(pieces) if p.isalpha() and max(p) <= "ÿ"]
            for i in range(0, len(plain), 2000):
                some = plain[i : i + 2000]
                text = "\n".join([pieces[k].lower().encode().decode("latin-1").translate(signs) for k in some])
                one = words.encode(text, add_special_tokens=False)
                ends = np.cumsum(np.bincount(one.word_ids, minlength=len(some))).tolist()
                ids = one.ids
                for k, a, b in zip(some, [0, *ends], ends):
                    found[k] = ids[a:b]
            rest = sorted(set(range(len(pieces))) - set(plain))
            for k, one in zip(rest, tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)):
                found[k] = one.ids
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            return np.array([x for one in found for x in one], np.int32), lengths

        return PieceValues(encode)

    return once_per_process(f"word ids of {path}", make)
