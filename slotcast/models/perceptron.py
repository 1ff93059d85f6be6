"""The arithmetic of a dense ReLU network, for use inside tasks. MLlib has no such regressor.

All weights lie in one vector, layer after layer. A layer of m inputs and n outputs holds its
m x n weights, input by input, and then its n biases. A network's *state* has a row for each weight
with Adam's two moments beside it, which is all that it takes to go on training.
"""

import math
from collections.abc import Generator, Mapping, Sequence
from itertools import pairwise

import numpy as np

# The decay rates and epsilon of Adam (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7
# The moments of a dead unit are zeroed before they decay into slow, subnormal numbers.
_STEPS_PER_FLUSH, _NEGLIGIBLE = 100, 1e-25
# So many single-precision numbers fill a cache line.
_LINE = 16
# Random numbers are drawn two megabytes at a time. Each makes four dice.
_DRAWN_AT_ONCE = 2**18


def _layer_views(weights: np.ndarray, shape: Sequence[int]) -> list[np.ndarray]:
    """Each layer's matrix with its biases as the last row, as views into one or more vectors."""
    blocks, start = [], 0
    for inputs, outputs in pairwise(shape):
        end = start + (inputs + 1) * outputs
        blocks.append(
            weights[..., start:end].reshape(*weights.shape[:-1], inputs + 1, outputs)
        )
        start = end
    return blocks


def forward(
    inputs: np.ndarray, weights: np.ndarray, shape: Sequence[int]
) -> np.ndarray:
    """The output for each row of ``inputs``. With no hidden layer this is a linear model."""
    *hidden, last = _layer_views(weights, shape)
    for block in hidden:
        inputs = inputs @ block[:-1]
        inputs += block[-1]
        np.maximum(inputs, 0, out=inputs)
    return (inputs @ last[:-1] + last[-1])[:, 0]


def initialize_state(shape: Sequence[int], random: np.random.Generator) -> np.ndarray:
    """Uniform weights scaled to each layer's size (Glorot and Bengio, 2010), and zeros besides."""
    weights = np.zeros(
        sum((inputs + 1) * outputs for inputs, outputs in pairwise(shape))
    )
    for block in _layer_views(weights, shape):
        limit = np.sqrt(6 / sum(block[:-1].shape))
        block[:-1] = random.uniform(-limit, limit, block[:-1].shape)
    return np.pad(weights[:, None], ((0, 0), (0, 2))).astype(np.float32)


def deserialize_state(stored: bytes) -> np.ndarray:
    """A state from its bytes."""
    return np.frombuffer(stored, np.float32).reshape(-1, 3)


def _zeros(*shape: int) -> np.ndarray:
    """Zeros that start on a cache line, which about doubles the speed of vector instructions."""
    memory = np.zeros(math.prod(shape) + _LINE, np.float32)
    start = -memory.ctypes.data // memory.itemsize % _LINE
    return memory[start : start + math.prod(shape)].reshape(shape)


class _Backpropagation:
    """The buffers for mini-batches of one size, by hidden layer, network, unit and row.

    Every layer has one more unit that is always 1, so that biases need no steps of their own.
    Slicing an array costs as much as a pass over a layer, so all views are taken beforehand.
    """

    def __init__(
        self, blocks: list, slopes: list, dropouts: np.ndarray, rows: int
    ) -> None:
        networks, units, _ = blocks[-1].shape
        size = len(blocks) - 1, networks, units, rows
        self.signals, self.masks, self._gates, self._scales = (
            _zeros(*size) for _ in range(4)
        )
        self.n_draws = len(self.signals) * units * rows // 4 + 1
        self._flags = np.zeros(size, bool)
        self._odds = np.zeros(size, np.uint16)
        self.signals[:, :, -1] = self._scales[:, :, -1] = 1
        self._scales[:, :, :-1] = 1 / (1 - dropouts[:, None, None])
        self._odds[:, :, :-1] = np.rint(dropouts[:, None, None] * 2**16)
        self._floor = _zeros(*size[1:])
        self._miss = _zeros(networks, 1, rows)
        self._last_block = blocks[-1].mT
        self._forward = []
        self._backward = []
        for block, output, mask in zip(blocks, self.signals, self.masks, strict=False):
            self._forward.append((block.mT, output[:, :-1], output, mask))
        errors = _zeros(2, *size[1:])
        error = self._miss
        carry_back = np.multiply
        for depth in range(len(self.signals), 0, -1):
            earlier = errors[depth % 2]
            self._backward += [
                (np.matmul, self.signals[depth - 1], error.mT, slopes[depth]),
                (carry_back, blocks[depth][:, :-1], error, earlier[:, :-1]),
                (np.multiply, earlier, self._gates[depth - 1], earlier),
            ]
            error, carry_back = earlier[:, :-1], np.matmul
        self._first_error = error.mT
        self._first_slope = slopes[0]

    def draw_masks(self, random: np.random.Generator | np.ndarray) -> None:
        """Drop units out, by a generator or by its next ``n_draws`` raw numbers.

        All networks read the same dice, so none depends on its company.
        """
        if isinstance(random, np.random.Generator):
            random = random.bit_generator.random_raw(self.n_draws)
        layers, _, units, rows = self.masks.shape
        dice = random.view(np.uint16)[: layers * units * rows]
        np.greater_equal(
            dice.reshape(layers, 1, units, rows), self._odds, out=self._flags
        )
        self.masks[...] = self._flags
        self.masks *= self._scales

    def run(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Write the gradient of the mean squared error into the slopes.

        Inputs end in a 1. With a leading axis, they and the targets are each network's own.
        """
        signal = inputs = inputs.mT
        for block, sums, output, mask in self._forward:
            np.matmul(block, signal, sums)
            output *= mask
            signal = np.maximum(output, self._floor, out=output)
        self._gates[...] = np.greater(self.signals, 0, out=self._flags)
        self._gates *= self.masks

        miss = np.matmul(self._last_block, signal, self._miss)
        miss -= targets
        miss *= 2 / targets.shape[-1]
        for combine, first, second, result in self._backward:
            combine(first, second, result)
        np.matmul(inputs, self._first_error, self._first_slope)


class NetworkStack:
    """Networks of one shape and batch size that learn from equally many rows, as one array.

    A small network spends its time on calls rather than on arithmetic, and a stack shares those.
    Each member has its own ``dropout`` and ``learning_rate`` in ``settings``, and ends exactly as
    it would alone. The hidden layers must be equally wide.
    """

    def __init__(
        self,
        shape: Sequence[int],
        settings: Sequence[Mapping],
        states: Sequence[np.ndarray],
    ) -> None:
        self._shape = shape
        self._size = len(states[0])
        self._batch_size = settings[0]["batch_size"]
        self._dropouts = np.array([each["dropout"] for each in settings])
        self._rates = np.array(
            [[each["learning_rate"]] for each in settings], np.float32
        )
        self._memory = _zeros(4, len(states), math.ceil(self._size / _LINE) * _LINE)
        self.states[:] = states
        self._parts = tuple(self._memory)

    @property
    def states(self) -> np.ndarray:
        """The state of each member, as a view."""
        return self._memory[:3, :, : self._size].transpose(1, 2, 0)

    def run_epoch(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        epoch: int,
        random: np.random.Generator,
    ) -> None:
        """One pass of Adam over shuffled mini-batches, after ``epoch`` earlier ones."""
        train_epoch({self: [0]}, [(inputs, targets)], epoch, random)

    def _steps(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        sources: Sequence[int],
        epoch: int,
    ) -> Generator[bool, np.ndarray, None]:
        """Go through shuffled rows. Yield True to be sent raw numbers, and False at the end."""
        size = self._batch_size
        count = targets.shape[-1]
        draws = np.empty(0, np.uint64)
        source = sources[0] if len(set(sources)) == 1 else np.array(sources)
        layers = [_layer_views(self._memory[part], self._shape) for part in (0, 3)]
        starts, batch = range(0, count, size), None
        for step, start in enumerate(starts, epoch * len(starts) + 1):
            rows, part = min(size, count - start), slice(start, start + size)
            if not batch or rows < size:
                batch = _Backpropagation(*layers, self._dropouts, rows)
            used = draws[: batch.n_draws]
            draws = draws[batch.n_draws :]
            while lacking := batch.n_draws - len(used):
                draws = yield True
                used = np.concatenate([used, draws[:lacking]])
                draws = draws[lacking:]
            batch.draw_masks(used)
            batch.run(inputs[source, part], targets[source, :, part])
            self._adam_step(step)
        yield False

    def _adam_step(self, step: int) -> None:
        """The moments are kept as plain decayed sums; their normalisation goes into the rate."""
        weights, mean, square, gradient = self._parts
        mean_norm = (1 - _MEAN_DECAY) / (1 - _MEAN_DECAY**step)
        root_norm = ((1 - _SQUARE_DECAY) / (1 - _SQUARE_DECAY**step)) ** 0.5
        mean *= _MEAN_DECAY
        mean += gradient
        np.square(gradient, out=gradient)
        square *= _SQUARE_DECAY
        square += gradient
        np.sqrt(square, out=gradient)
        gradient += _EPSILON / root_norm
        np.divide(mean, gradient, out=gradient)
        gradient *= self._rates * (mean_norm / root_norm)
        weights -= gradient
        if step % _STEPS_PER_FLUSH == 0:
            for moment in (mean, square):
                moment *= np.abs(moment) >= _NEGLIGIBLE


def train_epoch(
    stacks: Mapping[NetworkStack, Sequence[int]],
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    epoch: int,
    random: np.random.Generator,
) -> None:
    """Run an epoch of several stacks. Each ends as it would alone with a copy of ``random``.

    The ``examples`` are pairs of inputs and targets, all equally long. Each stack comes with the
    place of every member's pair, or with one place for all.

    All would shuffle their rows alike and draw the same numbers, so that is done only once. The
    stacks take turns at each lot of numbers, which is then let go.
    """
    count, width = examples[0][0].shape
    order = random.permutation(count)
    inputs = np.ones((len(examples), count, width + 1), np.float32)
    targets = np.empty((len(examples), 1, count), np.float32)
    for place, (given, wanted) in enumerate(examples):
        inputs[place, :, :-1], targets[place] = given.take(order, axis=0), wanted[order]
    running = [
        stack._steps(inputs, targets, sources, epoch)
        for stack, sources in stacks.items()
    ]
    draws = None
    while running := [steps for steps in running if steps.send(draws)]:
        draws = random.bit_generator.random_raw(_DRAWN_AT_ONCE)
