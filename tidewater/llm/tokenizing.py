"""Exact token ids and counts from public tokenizer files, with a memo of words per Python worker.

Most words of a corpus repeat, and both kinds of tokenizers below treat words that white space
separates on their own. Each word is then encoded once and looked up afterwards. Tokenizers for which
this does not hold encode whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

# Words a memo holds before it starts afresh, and the longest word it holds.
MEMO_WORDS = 700_000
MEMO_LENGTH = 64
# Marks that may close a word. The apostrophe is not among them, because splitters treat it apart.
CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def forget_long(memo: dict, words: list) -> None:
    """Drop the long ones of the ``words`` just added: they hardly repeat and would fill the memory."""
    for word in words:
        if len(word) > MEMO_LENGTH:
            del memo[word]


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, by a ``tokenizers`` definition.

    A word of Latin letters, with or without closing marks, is one or two pieces to the definition's own
    splitter, and pieces go to the vocabulary directly. All other words pass through the definition.
    """

    def __init__(self, definition: bytes):
        import numpy as np
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        text = definition.decode()
        self.whole = Tokenizer.from_str(text)
        parts = json.loads(text) | {"normalizer": None, "added_tokens": []}
        self.plain = Tokenizer.from_str(json.dumps(parts))
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix, vocabulary = parts["model"].get("end_of_word_suffix"), self.plain.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.by_word = self._ids(["ab cd", "ab\ncd"]) == [b"".join(self._ids(["ab", "cd"]))] * 2
        self.direct = bool(suffix) and self._ids(["Été.%"]) == [b"".join(self._piece_ids(["été", ".%"]))]
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[bytes]:
        import numpy as np

        return [np.array(x.ids, "<u4").tobytes() for x in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces, encoded a hundred at once; the last token of each piece is marked as such."""
        import numpy as np

        found = []
        rows = [" ".join(pieces[i:i + 100]) for i in range(0, len(pieces), 100)]
        for row in self.plain.encode_batch_fast(rows, add_special_tokens=False):
            ids = np.array(row.ids, "<u4")
            packed, start = ids.tobytes(), 0
            for end in (4 * np.flatnonzero(self.closes[ids]) + 4).tolist():
                found.append(packed[start:end])
                start = end
        return found

    def _learn(self, words: list[bytes]) -> None:
        parts, others = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            letters = text.rstrip(CLOSING)
            if self.direct and letters.isalpha() and (letters.isascii() or max(letters) < "ɐ"):
                parts.append((word, letters.lower(), text[len(letters):]))
            else:
                others.append((word, text))
        pieces = self.pieces
        new = list({x for _, *pair in parts for x in pair if x not in pieces})
        pieces.update(zip(new, self._piece_ids(new)))
        self.words.update((word, pieces[a] + pieces[b]) for word, a, b in parts)
        self.words.update(zip([w for w, _ in others], self._ids([t for _, t in others])))
        forget_long(pieces, new)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text; NULL counts as empty."""
        if not self.by_word:
            return self._ids([(x or b"").decode("utf-8", "replace") for x in texts])
        if len(self.words) > MEMO_WORDS:
            self.words, self.pieces = {}, {"": b""}
        split = [(x or b"").split() for x in texts]
        new = list(set().union(*split).difference(self.words))
        self._learn(new)
        found = [b"".join(map(self.words.__getitem__, words)) for words in split]
        forget_long(self.words, new)
        return found


class PieceCounts:
    """Token counts of texts by a ``sentencepiece`` model.

    If the model changes no character and no piece has a space after another character, a text's
    pieces are those of its words, each with the space before it.
    """

    def __init__(self, model: bytes):
        import numpy as np
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.opens = np.array([x.startswith("▁") for x in pieces])
        self.by_word = self.model.normalize("ﬁ A  b") == "▁ﬁ A▁▁b" and not any(
            "▁" in x.lstrip("▁") for x in pieces)
        self.memo: dict[str, int] = {}

    def _count(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(texts, num_threads=1)]

    def _word_counts(self, words: list[str]) -> list[int]:
        """Tokens of each word, encoded a hundred at once; a word's first token begins with its space."""
        import numpy as np

        found = []
        for row in self.model.encode([" ".join(words[i:i + 100]) for i in range(0, len(words), 100)], num_threads=1):
            found += np.diff(np.append(np.flatnonzero(self.opens[row]), len(row))).tolist()
        return found

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; NULL counts as empty."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        memo, split, whole = self.memo, {}, {}
        for i, text in enumerate(texts):
            if self.by_word and text and "  " not in text and "▁" not in text and text[0] != " " and text[-1] != " ":
                split[i] = text.split(" ")
            else:
                whole[i] = text or ""
        new = list(set().union(*split.values()).difference(memo))
        memo.update(zip(new, self._word_counts(new)))
        counts = {i: sum(map(memo.__getitem__, words)) for i, words in split.items()}
        forget_long(memo, new)
        counts |= zip(whole, self._count(list(whole.values())))
        return [counts[i] for i in range(len(texts))]


class TextCounts:
    """Token counts of texts by a ``tokenizers`` definition, each text encoded whole."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())

    def count(self, texts: list[str | None]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast([x or "" for x in texts], add_special_tokens=False)]


@lru_cache(maxsize=2)
def _made(kind: type, digest: str, holder: _Definition):
    # One worker runs one task at a time; threads inside a task would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kind(holder.data)


class _Definition:
    """A tokenizer file's bytes, equal to any other with the same digest."""

    def __init__(self, data: bytes):
        self.data, self.digest = data, hashlib.sha256(data).hexdigest()

    def __eq__(self, other):
        return isinstance(other, _Definition) and self.digest == other.digest

    def __hash__(self):
        return hash(self.digest)


class TokenizerFile:
    """A tokenizer file read once, to be sent to tasks; each Python worker builds its tokenizer once."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.definition = _Definition(file.read())
        self.pieces = path.endswith(".model")

    @property
    def digest(self) -> str:
        return self.definition.digest

    def ids(self) -> WordIds:
        return _made(WordIds, self.digest, self.definition)

    def counts(self) -> PieceCounts | TextCounts:
        return _made(PieceCounts if self.pieces else TextCounts, self.digest, self.definition)
