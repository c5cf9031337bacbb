"""Static range asymmetric numeral system (rANS) coding of token ids.

A block distributes its ids round-robin across many coder states (lanes), which share one stream of
32-bit words (Giesen, "Interleaved entropy coders", 2014). One vectorized step advances all lanes.
Decoding a block requires only the frequency table. The block layout is little-endian:

    magic "rANS", u32 CRC-32 of the rest, u64 id count, u32 lanes, u32 steps between checkpoints
    per checkpoint: u64 word offset, u32 CRC-32 of the segment's ids, u64 state of each lane
    the stream: u32 words
"""

import struct
import zlib
from functools import cached_property

import numpy as np

from paytally.llm.support.tasks import lengths_to_offsets

LANES = 1024
CHECKPOINT_STEPS = 512

_MAGIC = b"rANS"
_PREAMBLE = struct.Struct("<4sI")
_HEADER = struct.Struct("<QII")
# Between steps, each state is normalized to [2^31, 2^63).
_STATE_BITS = 63
_WORD_BITS = 32
_MIN_STATE = 1 << (_STATE_BITS - _WORD_BITS)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def packed(ids: np.ndarray) -> bytes:
    """Serialize ids as little-endian unsigned 32-bit integers."""
    return ids.astype("<u4").tobytes()


class FrequencyTable:
    """Quantized token frequencies: the number of slots per id, out of ``2 ** precision``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self.precision = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate slots in proportion to the counts, with at least one per observed id."""
        frequencies = (counts > 0).astype(np.int64)
        if num_distinct := int(frequencies.sum()):
            num_slots = 1 << max(16, num_distinct.bit_length() + 4)
            frequencies += (counts / counts.sum() * (num_slots - num_distinct)).astype(
                np.int64
            )
            frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table written by ``to_bytes``."""
        return cls(np.frombuffer(data, "<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the table as one unsigned 32-bit frequency per id."""
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def slot_ids(self) -> np.ndarray:
        """Lookup array mapping each slot to its token id."""
        ids = np.arange(len(self.frequencies), dtype=np.int32)
        return np.repeat(ids, self.frequencies.astype(np.int64))


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u8"), ("crc32", "<u4"), ("states", "<u8", (num_lanes,))]
    )


def _encode_ids(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode ids in reverse, updating ``states`` in place. Return emitted words in read order."""
    frequencies = table.frequencies.take(ids)
    first_slots = table.first_slots.take(ids)
    if not frequencies.all():
        raise ValueError("an id has no slot in the frequency table")
    limits = frequencies << (_STATE_BITS - table.precision)
    words = []
    for start in reversed(range(0, len(ids), len(states))):
        step = slice(start, start + len(states))
        lanes = states[: len(ids) - start]
        renorm_indices = np.flatnonzero(lanes >= limits[step])
        words.append(lanes[renorm_indices])
        lanes[renorm_indices] = words[-1] >> _WORD_BITS
        quotients, remainders = np.divmod(lanes, frequencies[step])
        np.add(quotients << table.precision, remainders + first_slots[step], out=lanes)
    return np.concatenate(words[::-1]).astype("<u4")


def _decode_ids(
    count: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode ``count`` ids, updating ``states`` in place and renormalizing them from ``words``."""
    ids, words_read = np.empty(count, np.int32), 0
    for start in range(0, count, len(states)):
        lanes = states[: count - start]
        slots = lanes & ((1 << table.precision) - 1)
        step_ids = ids[start : start + len(lanes)] = table.slot_ids.take(
            slots.view(np.int64)
        )
        scaled = table.frequencies.take(step_ids) * (lanes >> table.precision)
        np.add(scaled, slots - table.first_slots.take(step_ids), out=lanes)
        renorm_indices = np.flatnonzero(lanes < _MIN_STATE)
        if words_read + len(renorm_indices) > len(words):
            raise CorruptBlockError("the stream ends early")
        lanes[renorm_indices] = (lanes[renorm_indices] << _WORD_BITS) | words[
            words_read : words_read + len(renorm_indices)
        ]
        words_read += len(renorm_indices)
    return ids


def encode_block(
    ids: np.ndarray,
    table: FrequencyTable,
    num_lanes: int = LANES,
    checkpoint_steps: int = CHECKPOINT_STEPS,
) -> bytes:
    """Encode a block, checkpointing every ``checkpoint_steps``. Short blocks use fewer lanes."""
    num_lanes = min(num_lanes, len(ids) // checkpoint_steps + 1)
    segments = [
        ids[start : start + num_lanes * checkpoint_steps]
        for start in range(0, len(ids), num_lanes * checkpoint_steps)
    ]
    checkpoints = np.zeros(len(segments), _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, _MIN_STATE, np.uint64)
    streams = []
    for index, segment in reversed(list(enumerate(segments))):
        streams.insert(0, _encode_ids(segment, states, table))
        checkpoints[index] = 0, zlib.crc32(packed(segment)), states
    checkpoints["word"] = lengths_to_offsets([len(stream) for stream in streams])[:-1]
    body = b"".join(
        [
            _HEADER.pack(len(ids), num_lanes, checkpoint_steps),
            checkpoints.tobytes(),
            *streams,
        ]
    )
    return _PREAMBLE.pack(_MAGIC, zlib.crc32(body)) + body


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode ids ``start:stop`` of a block, beginning at the nearest preceding checkpoint."""
    body = memoryview(block)[_PREAMBLE.size :]
    if block[: _PREAMBLE.size] != _PREAMBLE.pack(_MAGIC, zlib.crc32(body)):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    count, num_lanes, checkpoint_steps = _HEADER.unpack_from(body)
    stop = count if stop is None else min(stop, count)
    stride = num_lanes * checkpoint_steps
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(num_lanes), -(-count // stride), _HEADER.size
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)

    aligned_start = start - start % stride
    segments = [np.empty(0, np.int32)]
    for segment_start in range(aligned_start, stop, stride):
        word_offset, crc32, states = checkpoints[segment_start // stride]
        segments.append(
            _decode_ids(
                min(stride, count - segment_start),
                states.copy(),
                words[word_offset:],
                table,
            )
        )
        if zlib.crc32(packed(segments[-1])) != crc32:
            raise CorruptBlockError("the decoded ids do not match their checksum")
    return np.concatenate(segments)[start - aligned_start : stop - aligned_start]
