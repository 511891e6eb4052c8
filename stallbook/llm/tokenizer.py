"""Batch encoding with pretrained Hugging Face and SentencePiece tokenizers."""

import hashlib
import json
import os
import re
from dataclasses import dataclass, field
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stallbook.llm.batches import WORKER_CACHE, to_list_array
from stallbook.llm.text_arrays import Ragged

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

MAX_REMEMBERED_BYTES = 1 << 26

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_TEXT = 25
_WORDS_PER_CALL = 1000
_WORDS_PER_PART = 1 << 16
_SEPARATOR = "~"

# Steps in a `tokenizers` pipeline that process each word independently of its position.
_LOCAL_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOCAL_PRE_TOKENIZERS = {
    "ByteLevel",
    "Digits",
    "Punctuation",
    "Split",
    "Whitespace",
    "WhitespaceSplit",
}

# A split regex alternative that cannot match whitespace: a literal, letters or numbers, or a class excluding \s.
_NON_WHITESPACE_BRANCH_PATTERN = re.compile(
    r"['\w]+|\[?\\p\{[LN]\}\]?\+?|\[\^\\s(\\p\{[LN]\})*\]\+?"
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. `digest` covers both the contents and the library version."""

    library: str
    digest: str
    ignores_spacing: bool
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `.json` file for `tokenizers` or a `.model` file for `sentencepiece`."""
        if (library := LIBRARY_BY_EXTENSION.get(Path(path).suffix)) is None:
            raise ValueError(
                f"Not a tokenizer file ({', '.join(LIBRARY_BY_EXTENSION)}): {path}"
            )
        content = Path(path).read_bytes()
        digest = hashlib.sha256(
            f"{library} {version(library)} ".encode() + content
        ).hexdigest()
        return cls(
            library,
            digest,
            library == "tokenizers" and _encodes_word_by_word(content),
            content,
        )


class Encoder:
    """Produces the same token ids as the underlying library, without added special tokens, truncation or padding.

    If the tokenizer `ignores_spacing`, a text's ids are the concatenation of its words' ids, so the library is
    only called for words missing from this process's cache.
    """

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=vocabulary.content)
            self._ask = lambda texts: processor.encode(texts, num_threads=1)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(vocabulary.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._ask = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        self.ignores_spacing = vocabulary.ignores_spacing
        self._separator = self._ask([_SEPARATOR])[0]
        self._memory = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode non-null texts as token ids. The word cache is scanned once per call, so prefer large batches."""
        if not self.ignores_spacing:
            ids = pa.array(
                (self._ask([text])[0] for text in texts.to_pylist()),
                _TOKEN_IDS_TYPE,
                size=len(texts),
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        word_bounds = np.array(word_lists.offsets)
        del word_lists
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_bounds]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._memory["word"], words)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words) or 1, _WORDS_PER_CALL)
        )
        new_ids = pa.concat_arrays(
            [
                self._encode_words(batch.to_numpy(zero_copy_only=False))
                for batch in batches
            ]
        )
        ids = pa.concat_arrays(
            [*self._memory["ids"].filter(input_indices.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, new_entries: pa.Table) -> None:
        """Append entries to the word cache, rewriting only the last chunk to avoid copying the whole cache."""
        if self._memory.nbytes > MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._memory = self._memory[: len(self._memory) // 2]
        tail_start = len(self._memory) - len(self._memory) % _WORDS_PER_PART
        tail = pa.concat_tables([self._memory[tail_start:], new_entries])
        chunks = [
            pa.concat_batches([chunk])
            for chunk in tail.combine_chunks().to_batches(_WORDS_PER_PART)
        ]
        self._memory = pa.Table.from_batches(
            [*self._memory[:tail_start].to_batches(), *chunks], new_entries.schema
        )

    def _encode_words(self, words: np.ndarray) -> pa.ListArray:
        """Encode words as short separator-joined texts, which is much faster than encoding them individually."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [
            f" {_SEPARATOR} ".join([*words[start : start + _WORDS_PER_TEXT], ""])
            for start in starts
        ]
        ids = np.fromiter(chain(self._separator, *self._ask(texts)), np.uint32)
        separator_indices = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else ()
        )
        if len(separator_indices) != len(words) + 1:
            return pa.array(self._ask(list(words)), _TOKEN_IDS_TYPE)
        return to_list_array(
            np.delete(ids, separator_indices),
            separator_indices - np.arange(len(separator_indices)),
        )


def _encodes_word_by_word(config_json: bytes) -> bool:
    """Return whether whitespace is dropped before any token can span it. Unrecognized steps give False."""
    config = json.loads(config_json)

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [
        {"type": None}
    ]
    if (
        first_step["type"] == "Split"
        and first_step["behavior"] == "Removed"
        and first_step["invert"]
    ):
        drops_whitespace = all(
            map(
                _NON_WHITESPACE_BRANCH_PATTERN.fullmatch,
                first_step["pattern"].get("Regex", " ").split("|"),
            )
        )
    else:
        drops_whitespace = first_step["type"] in ("Whitespace", "WhitespaceSplit")
    return (
        drops_whitespace
        and all(step["type"] in _LOCAL_PRE_TOKENIZERS for step in remaining_steps)
        and all(
            step["type"] in _LOCAL_NORMALIZERS
            or step == _COLLAPSE_WHITESPACE_NORMALIZER
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            re.search(r"\s", token["content"])
            for token in config.get("added_tokens", ())
        )
    )


def get_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return this worker's cached encoder for `vocabulary`, which is reused across tasks."""
    if vocabulary not in WORKER_CACHE:
        WORKER_CACHE[vocabulary] = Encoder(vocabulary)
    return WORKER_CACHE[vocabulary]
