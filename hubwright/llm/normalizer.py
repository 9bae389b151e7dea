"""SentencePiece text normalisation that tracks the source offset of each output byte."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from hubwright.llm.arrays import concat_ranges

SPACE = ord(" ")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()

# Protobuf field numbers in the model file, for ModelProto, TrainerSpec and NormalizerSpec in turn.
TRAINER_SPEC, NORMALIZER_SPEC = 2, 3
WHITESPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5

# Protobuf wire types, and the byte widths of the fixed-size types.
VARINT, LENGTH_DELIMITED = 0, 2
FIXED_WIDTHS = {1: 8, 5: 4}


class NormalizedText(NamedTuple):
    """Output bytes, their source offsets, and the offset where the source's leading spaces end."""

    content: np.ndarray
    origin: np.ndarray
    indent: int


class CharacterMap:
    """Compiled rewrite rules: a double-array trie followed by NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self._label = units & 0x800000FF
        self._ends_rule = units & 0x100 != 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, text: bytes, protected: Sequence[bytes]) -> NormalizedText:
        """Apply the longest matching rule at each position, from left to right.

        A `protected` symbol is copied unchanged, overriding any rule at the same position.
        """
        source = np.frombuffer(text, np.uint8)
        consumed, rule = self._longest_rules(source)
        for symbol in sorted(protected, key=len):
            positions = [
                match.start()
                for match in re.finditer(b"(?=%b)" % re.escape(symbol), text)
            ]
            consumed[positions], rule[positions] = len(symbol), -1
        is_segment_start = source & 0xC0 != 0x80
        for pos in np.flatnonzero(consumed > 1).tolist():
            if is_segment_start[pos]:
                is_segment_start[pos + 1 : pos + consumed[pos]] = False
        segment_starts = np.flatnonzero(is_segment_start)
        rule = rule[segment_starts]
        replacement_lengths = (
            self._terminators[np.searchsorted(self._terminators, rule)] - rule
        )
        lengths = np.where(
            rule < 0, np.diff(segment_starts, append=len(source)), replacement_lengths
        )
        buffer = np.concatenate([source, self._replacements])
        buffer_starts = np.where(rule < 0, segment_starts, len(source) + rule)
        indent = segment_starts[(lengths != 1) | (buffer[buffer_starts] != SPACE)].min(
            initial=len(source)
        )
        return NormalizedText(
            buffer[concat_ranges(buffer_starts, lengths)],
            np.repeat(segment_starts, lengths),
            indent,
        )

    def _longest_rules(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all positions at once. Returns (bytes consumed, rule or -1)."""
        consumed = np.zeros(len(source), np.int64)
        rule = np.full(len(source), -1)
        positions = np.arange(len(source))
        nodes = np.full(len(source), self._children[0])
        # Rules cannot match a NUL byte or run past the end. The sentinel -1 matches no label.
        labels = np.append(np.where(source, source.astype(np.int64), -1), -1)
        depth = 0
        while len(positions):
            label = labels[positions + depth]
            nodes = nodes ^ np.maximum(label, 0)
            has_transition = self._label[nodes] == label
            positions = positions[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._children[nodes]
            depth += 1
            consumed[positions[is_terminal]] = depth
            rule[positions[is_terminal]] = self._value[nodes[is_terminal]]
        return consumed, rule


@dataclass(frozen=True)
class Normalizer:
    compiled_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    protected: tuple[bytes, ...] = ()

    @classmethod
    def of_model(cls, model: bytes, protected: Sequence[bytes] = ()) -> "Normalizer":
        trainer, spec = (
            _read_submessage(model, field) for field in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        if trainer.get(WHITESPACE_AS_SUFFIX) or not spec.get(ESCAPE_WHITESPACES, True):
            raise ValueError(
                "Only models that mark the space before a word are supported"
            )
        return cls(
            spec.get(CHARACTER_MAP, b""),
            bool(spec.get(ADD_DUMMY_PREFIX, True)),
            bool(spec.get(REMOVE_EXTRA_WHITESPACES, True)),
            tuple(protected),
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 and each byte's offset in `text`, plus the end offset."""
        result, source_offsets, indent = self._rewrite(text)
        start = 0
        if self.remove_extra_whitespaces:
            keep_mask = ~_find_extra_spaces(result, source_offsets)
            result = result[keep_mask]
            source_offsets = source_offsets[keep_mask]
            start = indent
        if self.add_dummy_prefix and start < len(text):
            result = np.concatenate([np.uint8([SPACE]), result])
            source_offsets = np.concatenate([[start], source_offsets])
        source_offsets = np.repeat(
            source_offsets, np.where(result == SPACE, len(SPACE_MARK), 1)
        )
        escaped = result.tobytes().replace(b" ", SPACE_MARK)
        end = len(escaped)
        while self.remove_extra_whitespaces and escaped.endswith(SPACE_MARK, 0, end):
            end -= len(SPACE_MARK)
        return escaped[:end], np.concatenate([source_offsets, [len(text)]])[: end + 1]

    def _rewrite(self, text: bytes) -> NormalizedText:
        if self.compiled_map:
            return self._character_map.rewrite(text, self.protected)
        content = np.frombuffer(text, np.uint8)
        source_offsets = np.maximum.accumulate(
            np.arange(len(text)) * (content & 0xC0 != 0x80)
        )
        return NormalizedText(
            content, source_offsets, len(text) - len(text.lstrip(b" "))
        )

    @cached_property
    def _character_map(self) -> CharacterMap:
        return CharacterMap(self.compiled_map)


def disable_normalizer(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised.

    Relies on appended protobuf fields overriding earlier ones.
    """
    empty_map = (CHARACTER_MAP << 3 | LENGTH_DELIMITED, 0)
    spec = bytes(
        [*empty_map, ADD_DUMMY_PREFIX << 3, 0, REMOVE_EXTRA_WHITESPACES << 3, 0]
    )
    return model + bytes([NORMALIZER_SPEC << 3 | LENGTH_DELIMITED, len(spec)]) + spec


def iter_message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 in FIXED_WIDTHS:
            value = FIXED_WIDTHS[tag & 7]
        else:
            value, pos = _read_varint(message, pos)
        if tag & 7 != VARINT:
            value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1


def _read_submessage(message: bytes, field_number: int) -> dict[int, int | bytes]:
    parts = (
        value
        for number, value in iter_message_fields(message)
        if number == field_number
    )
    return dict(iter_message_fields(b"".join(parts)))


def _find_extra_spaces(text: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Flag a rewritten segment's leading spaces if it starts the text or follows a space."""
    last_non_space = np.maximum.accumulate(
        np.where(text != SPACE, np.arange(len(text)), -2)
    )
    return last_non_space < np.searchsorted(source_offsets, source_offsets) - 1
