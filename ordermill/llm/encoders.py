"""Token ids and token counts of whole texts, exactly as the tokenizer libraries give them.

Vocabulary files are read where the job is planned and travel to the executors inside the task,
so executors need no copy of them.

Libraries encode a text word by word, yet spend most of their time on words they have encoded
before. Where a vocabulary lets no token reach across a space, the encoders here split texts at
spaces and remember each word, up to a bound; other vocabularies get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_OF_WORD = "</w>"
REMEMBERED_WORDS = 600_000
WORDS_PER_CALL = 256
TEXTS_PER_CALL = 50


class WordMemory(dict):
    """Encoded words. Past its bound it falls back to the first quarter of it, mostly common words."""

    def __init__(self, bound: int = REMEMBERED_WORDS):
        super().__init__()
        self.bound = bound
        self.first: dict | None = None

    def make_room(self) -> None:
        """Called after each step, so that no more than ``bound`` words are kept between steps."""
        if self.first is None and len(self) > self.bound // 4:
            self.first = dict(islice(self.items(), self.bound // 4))
        if len(self) > self.bound:
            self.clear()
            self.update(self.first)


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct space-separated words of all texts, each word's place among them, and where each text's words start."""
    lists = pc.split_pattern(texts, " ")
    words = lists.values.dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), lists.offsets.to_numpy()


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return totals[offsets[1:]] - totals[offsets[:-1]]


class IdEncoder:
    """Token ids by the ``tokenizers`` library, without added special tokens."""

    def __init__(self, vocabulary: bytes, remembered: int = REMEMBERED_WORDS):
        # Spark runs a task per core already; the library's own threads would only add memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary.decode())
        spec = json.loads(vocabulary)
        self.memory = WordMemory(remembered) if _drops_white_space(spec) else None
        if self.memory is not None:
            self.ends_word = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
            self.ends_word[[i for t, i in spec["model"]["vocab"].items() if t.endswith(END_OF_WORD)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many of them each text has. No text may be null."""
        if self.memory is None:
            ids = self.whole(texts.to_pylist())
            return np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids], np.int64)
        distinct, words, offsets = distinct_words(pc.replace_substring(texts, "\n", " "))
        known = self._look_up(distinct)
        flat = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        per_word = sizes[words]
        behind = np.cumsum(per_word) - per_word
        ids = flat[np.repeat(starts[words] - behind, per_word) + np.arange(per_word.sum())]
        return ids, sums_between(per_word, offsets)

    def whole(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, straight from the library."""
        found: list[bytes] = []
        for at in range(0, len(texts), TEXTS_PER_CALL):  # the library's own results take many times the ids' memory
            part = self.library.encode_batch_fast(texts[at : at + TEXTS_PER_CALL], add_special_tokens=False)
            found += [np.array(x.ids, "<u4").tobytes() for x in part]
        return found

    def _look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self.memory.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, self._learn([words[i] for i in missing])):
            found[i] = ids
        self.memory.make_room()
        return found

    def _learn(self, words: list[str]) -> list[bytes]:
        """Encode distinct words that are not remembered yet, and remember them.

        Words of letters, perhaps with one mark behind, go through the library many at a time.
        """
        cores, others = {}, {mark for mark in ".," if mark not in self.memory}
        for word in words:
            core = word[:-1] if word[-1:] in (".", ",") else word
            if core.isalpha() and (core.isascii() or (max(core) < "ɐ" and "İ" not in core)):
                cores[word] = core.lower()
            else:
                others.add(word)
        others = list(others)
        learned = dict(zip(others, self.whole(others)))
        marks = {"": b""} | {mark: learned[mark] if mark in learned else self.memory[mark] for mark in ".,"}
        known = {core: self.memory.get(core) for core in set(cores.values()).difference(cores)}
        plain = [core for core in set(cores.values()) if known.get(core) is None]
        known.update(zip(plain, self._plain(plain)))
        for word, core in cores.items():
            learned[word] = known[core] + marks[word[-1] if word[-1] in ".," else ""]
        self.memory.update(known)
        self.memory.update(learned)
        return [learned[word] for word in words]

    def _plain(self, words: list[str]) -> list[bytes]:
        """Each word of letters ends with the one token that carries the end-of-word mark."""
        joined = [" ".join(words[i : i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)]
        raw = b"".join(self.whole(joined))
        ends = (np.flatnonzero(self.ends_word[np.frombuffer(raw, "<u4")]) + 1) * 4
        if len(ends) != len(words):
            return self.whole(words)
        stops = ends.tolist()
        return [raw[a:b] for a, b in zip([0, *stops], stops)]


def shared_id_encoder(vocabulary: bytes, remembered: int) -> IdEncoder:
    """One encoder per Python worker, so a task finds the words that earlier tasks have encoded.

    Each task brings its own copy of this module's functions and globals, so the encoder is kept with
    the library's module, which all tasks of a worker share.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_shared_encoder", {})
    key = (hash(vocabulary), remembered)
    if key not in kept:
        kept.clear()
        kept[key] = IdEncoder(vocabulary, remembered)
    return kept[key]


def _drops_white_space(spec: dict) -> bool:
    """Whether the tokenizer splits at white space and drops it, so that words are independent."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    first = steps[0]
    return (
        spec["model"].get("end_of_word_suffix") == END_OF_WORD
        and first.get("type") == "Split"
        and first.get("behavior") == "Removed"
        and first.get("invert") is True
        and r"[^\s" in first["pattern"].get("Regex", "")
    )


class PieceCounter:
    """Token counts by the ``sentencepiece`` library, without begin or end tokens.

    A text is cut before each run of spaces; no piece of a fitting vocabulary holds a space mark
    behind another character, so no token reaches across such a cut.
    """

    SPACE = "▁"

    def __init__(self, vocabulary: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        crossing = any(self.SPACE in p.lstrip(self.SPACE) for p in pieces)
        keeps_spaces = self.library.decode(self.library.encode(" a  b ")) == " a  b "
        self.memory = None if crossing or not keeps_spaces else WordMemory()
        self.last_space = len(self.library.encode("a ")) - len(self.library.encode("a"))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Each text's number of tokens. No text may be null."""
        if self.memory is None:
            return np.array(self.whole(texts.to_pylist()), np.int64)
        # single spaces between words: each word is a part, and the library puts its space before it
        odd = pc.match_substring_regex(texts, "^ |  | $|^$|" + self.SPACE)
        counts = np.zeros(len(texts), np.int64)
        where = odd.to_numpy(zero_copy_only=False)
        distinct, words, offsets = distinct_words(texts.filter(pc.invert(odd)))
        counts[~where] = sums_between(np.array(self._look_up(distinct), np.int64)[words], offsets)
        for i, text in zip(np.flatnonzero(where), texts.filter(odd).to_pylist()):
            parts = self._cut(text)
            counts[i] = sum(self._look_up(parts)) + self.last_space * self._has_last_space(text)
        return counts

    def whole(self, texts: list[str]) -> list[int]:
        """Each text's number of tokens, straight from the library."""
        return list(map(len, self.library.encode(texts, num_threads=1)))

    def _look_up(self, parts: list[str]) -> list[int]:
        found = list(map(self.memory.get, parts))
        missing = [i for i, n in enumerate(found) if n is None]
        new = [parts[i] for i in missing]
        for i, part, n in zip(missing, new, self.whole(new)):
            found[i] = self.memory[part] = n
        self.memory.make_room()
        return found

    def _has_last_space(self, text: str) -> bool:
        """A single space at the end is a part of its own, which the library cannot be given alone."""
        return text[-1:] == " " and text[-2:] != "  " and len(text) > 1 and self.SPACE not in text

    def _cut(self, text: str) -> list[str]:
        """Parts without the one space that the library puts before each of them itself."""
        if self.SPACE in text or not text.strip(" "):
            return [text]
        parts = [p[1:] for p in re.findall(" +[^ ]+| +$", f" {text}")]
        return parts[:-1] if parts[-1] == "" else parts


class IdCounter:
    """Token counts by the ``tokenizers`` library."""

    def __init__(self, vocabulary: bytes):
        self.encoder = IdEncoder(vocabulary)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Each text's number of tokens. No text may be null."""
        return self.encoder.encode(texts)[1]


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
