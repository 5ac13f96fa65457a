"""Adaptive context-mixing range coder for a single block of symbols.

A block is split into lanes that are coded in parallel, so NumPy can vectorise each step across
thousands of lanes. Each lane has its own range coder, and all lanes share one model. The model
starts untrained and adapts to the symbols coded so far, identically in the encoder and decoder.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_ALPHABET = 1 << 20

_MAX_LANES, _MIN_LANE_LENGTH = 8192, 256
_STEPS_PER_UPDATE = 32

# Probabilities are fixed-point in units of 2 ** -28, and the output is written as 32-bit digits.
_PRECISION = 28
_DIGIT_BITS = 32
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1

# A prediction's confidence ranges from 0 to this value, based on its recent accuracy.
_MAX_CONFIDENCE = 3
_NUM_CONFIDENCE_STATES = 2 * (_MAX_CONFIDENCE + 1) ** 2
_PAIR_CONTEXTS, _PAIR_MULTIPLIER = 1 << 18, 1021


class _ContextPrediction(NamedTuple):
    """Per-lane context, predicted next symbol and confidence (``trust``)."""

    context: np.ndarray
    symbol: np.ndarray
    trust: np.ndarray


class _ContextPredictor:
    """Fixed-order predictor that tracks the likely next symbol for each context."""

    def __init__(self, num_contexts: int) -> None:
        self._symbols = np.zeros(num_contexts, np.int32)
        self._trust = np.zeros(num_contexts, np.int8)

    def guess(self, context: np.ndarray) -> _ContextPrediction:
        context = context.astype(np.intp)
        return _ContextPrediction(
            context, self._symbols.take(context), self._trust.take(context)
        )

    def learn(self, prediction: _ContextPrediction, symbols: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss. A miss at zero replaces the symbol."""
        confidence = (
            prediction.trust + 2 * (symbols == prediction.symbol).view(np.int8) - 1
        )
        self._symbols[prediction.context] = prediction.symbol + (
            symbols - prediction.symbol
        ) * (confidence < 0)
        self._trust[prediction.context] = (
            confidence + (confidence < 0) - (confidence > _MAX_CONFIDENCE)
        )


class _MixturePrediction(NamedTuple):
    """Per-lane predictions, with the probability mass of each and of one order-0 slot."""

    guess1: _ContextPrediction
    guess2: _ContextPrediction
    situation: np.ndarray
    slot_mass: np.ndarray
    mass1: np.ndarray
    mass2: np.ndarray


class _MixtureModel:
    """Linear mixture of three predictors of each lane's next symbol.

    Order 0 allocates slots by observed symbol frequency. Orders 1 and 2 each predict a single
    symbol from the previous one or two. The weights are selected by the predictions' confidence
    and whether they agree, and adapt to each order's contribution to the coded symbols.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._slots = 1 << min(22, max(10, alphabet_size.bit_length() + 4))
        self._counts = np.ones(alphabet_size, np.int64)
        self._order1 = _ContextPredictor(alphabet_size)
        self._order2 = _ContextPredictor(_PAIR_CONTEXTS)
        self._credit = np.repeat([[8.0], [1.0], [1.0]], _NUM_CONFIDENCE_STATES, axis=1)
        self._last = self._before_last = np.zeros(num_lanes, np.int32)
        self._steps = 0
        self._refresh()

    def forecast(self) -> _MixturePrediction:
        pair_context = (self._before_last * _PAIR_MULTIPLIER + self._last) & (
            _PAIR_CONTEXTS - 1
        )
        pred1 = self._order1.guess(self._last)
        pred2 = self._order2.guess(pair_context)
        confidence = pred1.trust * (_MAX_CONFIDENCE + 1) + pred2.trust
        state = (2 * confidence + (pred1.symbol == pred2.symbol)).astype(np.intp)
        return _MixturePrediction(
            pred1, pred2, state, *self._weights.take(state, axis=1)
        )

    def symbols_at(
        self, prediction: _MixturePrediction, points: np.ndarray
    ) -> np.ndarray:
        """Return the symbols whose probability intervals contain ``points``.

        A prediction's mass sits at the start of the predicted symbol's interval.
        """
        symbol1 = prediction.guess1.symbol
        symbol2 = prediction.guess2.symbol
        start1 = prediction.slot_mass * self._first_slot.take(
            symbol1
        ) + prediction.mass2 * (symbol1 > symbol2)
        start2 = prediction.slot_mass * self._first_slot.take(
            symbol2
        ) + prediction.mass1 * (symbol1 <= symbol2)
        mass_below1 = np.minimum(np.maximum(points, start1) - start1, prediction.mass1)
        mass_below2 = np.minimum(np.maximum(points, start2) - start2, prediction.mass2)
        slots = ((points - mass_below1 - mass_below2) / prediction.slot_mass).astype(
            np.intp
        )
        return self._owner.take(slots, mode="clip")

    def code(
        self, prediction: _MixturePrediction, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's interval, then update the model."""
        symbol1 = prediction.guess1.symbol
        symbol2 = prediction.guess2.symbol
        index = symbols.astype(np.intp)
        mass0 = prediction.slot_mass * self._slot_count.take(index)
        masses = (
            mass0,
            prediction.mass1 * (symbols == symbol1),
            prediction.mass2 * (symbols == symbol2),
        )
        sizes = masses[0] + masses[1] + masses[2]
        starts = prediction.slot_mass * self._first_slot.take(index)
        starts += prediction.mass1 * (symbols > symbol1) + prediction.mass2 * (
            symbols > symbol2
        )

        np.add.at(self._counts, index, 1)
        self._order1.learn(prediction.guess1, symbols)
        self._order2.learn(prediction.guess2, symbols)
        self._last, self._before_last = symbols, self._last
        self._steps += 1
        if self._steps % _STEPS_PER_UPDATE == 0 or self._steps.bit_count() == 1:
            self._credit += [
                np.bincount(prediction.situation, m / sizes, _NUM_CONFIDENCE_STATES)
                for m in masses
            ]
            self._refresh()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _refresh(self) -> None:
        """Quantise counts and weights to integers, keeping every symbol's probability non-zero."""
        spare_slots = self._slots - len(self._counts)
        self._slot_count = (
            1 + self._counts * spare_slots // self._counts.sum()
        ).astype(np.int32)
        self._first_slot = (
            np.cumsum(self._slot_count, dtype=np.int32) - self._slot_count
        )
        self._owner = np.repeat(
            np.arange(len(self._counts), dtype=np.int32), self._slot_count
        )
        shares = self._credit / self._credit.sum(axis=0)
        self._weights = (shares * ((1 << _PRECISION) - 2 * self._slots)).astype(
            np.int32
        )
        self._weights[0] = self._weights[0] // self._slots + 1
        self._credit = self._credit * 0.75 + 0.25


def lane_count(num_symbols: int) -> int:
    """Return the number of lanes for a block of ``num_symbols`` symbols."""
    return min(_MAX_LANES, max(1, num_symbols // _MIN_LANE_LENGTH))


def encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols in the range ``[0, alphabet_size)``.

    Returns the digits, concatenated in lane order, and the number of digits in each lane.
    """
    num_lanes = lane_count(len(symbols))
    steps = np.pad(symbols, (0, -len(symbols) % num_lanes)).reshape(num_lanes, -1).T
    low = np.zeros(num_lanes, np.uint64)
    carry = np.zeros(num_lanes, bool)
    width = np.full(num_lanes, np.iinfo(np.uint64).max)
    digits = np.zeros((len(steps) + 1, num_lanes), np.uint64)
    lane_sizes = np.zeros(num_lanes, np.int64)

    def add_to_low(increment: np.ndarray | int) -> None:
        np.add(low, increment, out=low)
        np.logical_or(carry, low < increment, out=carry)

    def write_digit(lanes: np.ndarray) -> None:
        overflow = carry[lanes].astype(np.uint64) << _DIGIT_BITS
        digits[lane_sizes[lanes], lanes] = overflow | low[lanes] >> _DIGIT_BITS
        lane_sizes[lanes] += 1
        low[lanes] <<= _DIGIT_BITS
        width[lanes] <<= _DIGIT_BITS
        carry[lanes] = False

    model = _MixtureModel(alphabet_size, num_lanes)
    for step in np.ascontiguousarray(steps, np.int32):
        starts, sizes = model.code(model.forecast(), step)
        unit = width >> _PRECISION
        add_to_low(unit * starts)
        np.multiply(unit, sizes, out=width)
        write_digit(np.flatnonzero(width <= _DIGIT_MASK))
    add_to_low(_DIGIT_MASK)
    write_digit(np.arange(num_lanes))
    lane_digits = digits[: lane_sizes.max()].T
    return (
        _propagate_carries(
            lane_digits[np.arange(lane_digits.shape[1]) < lane_sizes[:, None]]
        ),
        lane_sizes,
    )


def decode(
    digits: np.ndarray, lane_sizes: np.ndarray, num_symbols: int, alphabet_size: int
) -> np.ndarray:
    """Decode ``num_symbols`` symbols from the digits produced by ``encode``."""
    num_lanes = len(lane_sizes)
    lane_ends = np.cumsum(lane_sizes, dtype=np.int64)
    # The decoder reads one digit ahead of the encoder, so each lane needs a trailing zero.
    stream = np.insert(digits, lane_ends, 0).astype(np.uint64)
    positions = lane_ends - lane_sizes + np.arange(num_lanes) + 1
    code = stream[positions - 1] << _DIGIT_BITS | stream[positions]
    width = np.full(num_lanes, np.iinfo(np.uint64).max)
    steps = np.empty((-(-num_symbols // num_lanes), num_lanes), np.int32)
    model = _MixtureModel(alphabet_size, num_lanes)
    for step in steps:
        unit = width >> _PRECISION
        prediction = model.forecast()
        step[:] = model.symbols_at(prediction, (code // unit).astype(np.int32))
        starts, sizes = model.code(prediction, step)
        code -= unit * starts
        width = unit * sizes
        refill_lanes = np.flatnonzero(width <= _DIGIT_MASK)
        positions[refill_lanes] += 1
        code[refill_lanes] = (
            code[refill_lanes] << _DIGIT_BITS | stream[positions[refill_lanes]]
        )
        width[refill_lanes] <<= _DIGIT_BITS
    return steps.T.ravel()[:num_symbols]


def _propagate_carries(digits: np.ndarray) -> np.ndarray:
    """Carry each digit's overflow into the previous digit. A lane's first digit never overflows."""
    while (overflow := digits >> _DIGIT_BITS).any():
        digits &= _DIGIT_MASK
        digits[:-1] += overflow[1:]
    return digits.astype("<u4")
