"""Streaming BPE encoder and decoder. The output does not depend on chunk boundaries."""

import codecs
import re
import unicodedata
from array import array
from collections.abc import Sequence

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from landfall.llm.bpe.merges import MergeList, MergeTransducer
from landfall.llm.bpe.vocabulary import Vocabulary, byte_alphabet

WORD_CACHE_SIZE = 300_000

_MAX_CACHED_WORD_LENGTH = 64
# Enough characters for the pattern to distinguish a contraction from the rest of a run.
_WORD_TAIL_LENGTH = 4
_NON_LATIN_1_PATTERN = re.compile("[^\x00-\xff]")


class StreamEncoder:
    """Incrementally encodes text chunks into token ids, packed as 32-bit integers.

    Between chunks it buffers only input whose encoding could still change: a partial special
    token, a character with its combining marks, the last two words or the tail of a long word, and
    the symbols within the merge list's lookahead.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._words = _WordEncoder(vocabulary)

        self._specials = vocabulary.special_tokens
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_length = max(map(len, self._specials), default=1)

        self._folds = vocabulary.folds_text
        self._word = regex.compile(vocabulary.pattern)
        # Unicode versions differ beyond Latin-1, so use the `tokenizers` character tables there.
        self._folding = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitting = pre_tokenizers.Split(
            Regex(vocabulary.pattern), "removed", invert=True
        )
        self._unsearched = self._unfolded = self._unsplit = ""

    @property
    def held(self) -> int:
        """The number of characters and bytes currently buffered."""
        buffers = (
            self._unsearched,
            self._unfolded,
            self._unsplit,
            self._words.merger.pending,
        )
        return sum(map(len, buffers))

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Encode a chunk and return the finalized ids. `final` flushes and resets the encoder."""
        *segments, remainder = self._special.split(self._unsearched + chunk)
        ids = []
        for plain_text, special_token in zip(
            segments[::2], segments[1::2], strict=True
        ):
            ids += self._feed_plain(plain_text, True), _pack_ids(
                [self._specials[special_token]]
            )
        boundary = (
            len(remainder)
            if final
            else max(len(remainder) - self._special_length + 1, 0)
        )
        self._unsearched = remainder[boundary:]
        return b"".join([*ids, self._feed_plain(remainder[:boundary], final)])

    def _feed_plain(self, chunk: str, final: bool) -> bytes:
        text = self._unsplit + (self._fold(chunk, final) if self._folds else chunk)
        words, prefix, self._unsplit = self._split(text), "", ""
        if not final and words and text.endswith(words[-1]):
            self._unsplit = words.pop()
            if len(self._unsplit) > _MAX_CACHED_WORD_LENGTH:
                prefix, self._unsplit = (
                    self._unsplit[:-_WORD_TAIL_LENGTH],
                    self._unsplit[-_WORD_TAIL_LENGTH:],
                )
            elif words and text.endswith(words[-1] + self._unsplit):
                self._unsplit = words.pop() + self._unsplit

        ids = (
            [self._words.end(words.pop(0))]
            if words and self._words.merger.pending
            else []
        )
        ids += map(self._words.__getitem__, words)
        ids.append(self._words.extend(prefix))
        return b"".join(ids)

    def _fold(self, chunk: str, final: bool) -> str:
        text = self._unfolded + chunk
        boundary = len(text) if final else _last_composition_boundary(text)
        text, self._unfolded = text[:boundary], text[boundary:]
        return (
            self._folding.normalize_str(text)
            if _NON_LATIN_1_PATTERN.search(text)
            else text.lower()
        )

    def _split(self, text: str) -> list[str]:
        if _NON_LATIN_1_PATTERN.search(text):
            return [word for word, _ in self._splitting.pre_tokenize_str(text)]
        return self._word.findall(text, concurrent=False)


class StreamDecoder:
    """Incrementally decodes token ids into text, buffering incomplete UTF-8 sequences.

    Invalid UTF-8 becomes U+FFFD, and out-of-vocabulary ids are skipped. With `readable`, a
    vocabulary without a decoder yields text instead of raw tokens, with a space after each word.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        emit_raw_tokens = vocabulary.spells_tokens and not readable
        self._separator = b" " if emit_raw_tokens else b""
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        self._bytes = {}
        for token_id, token in enumerate(vocabulary.spellings):
            if emit_raw_tokens or token in vocabulary.special_tokens:
                self._bytes[token_id] = token.encode()
            else:
                stem = token.removesuffix(vocabulary.word_end)
                trailing_space = b" " if stem != token else b""
                self._bytes[token_id] = (
                    stem.translate(char_to_byte).encode("latin-1") + trailing_space
                )
        self._incomplete, self._begun = b"", False

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Decode ids and return the completed text. `final` flushes and resets the decoder."""
        data = self._separator.join(filter(None, map(self._bytes.get, ids)))
        if data and self._begun:
            data = self._separator + data
        self._begun = not final and (self._begun or bool(data))
        data = self._incomplete + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._incomplete = data[consumed:]
        return text


class _WordEncoder(dict):
    """Encodes a word incrementally. Key lookups encode whole words and cache the short ones."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.spellings)
        }
        self._inner = [token_to_id[char] for char in byte_alphabet()]
        self._last = [
            token_to_id[char + vocabulary.word_end] for char in byte_alphabet()
        ]
        self.merger = MergeTransducer(MergeList(vocabulary.merges))

    def extend(self, part: str) -> bytes:
        return _pack_ids(
            self.merger.feed([self._inner[byte] for byte in part.encode()])
        )

    def end(self, last_part: str) -> bytes:
        data = last_part.encode()
        symbols = [*map(self._inner.__getitem__, data[:-1]), self._last[data[-1]]]
        return _pack_ids(self.merger.feed(symbols) + self.merger.finish())

    def __missing__(self, word: str) -> bytes:
        ids = self.end(word)
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _last_composition_boundary(text: str) -> int:
    """Return the index of the last character that cannot combine with the preceding ones."""
    for position in range(len(text) - 1, 0, -1):
        is_hangul_vowel_or_final = "\u1160" <= text[position] <= "\u11ff"
        if (
            unicodedata.category(text[position])[0] != "M"
            and not is_hangul_vowel_or_final
        ):
            return position
    return 0
