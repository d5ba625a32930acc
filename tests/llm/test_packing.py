import numpy as np

from cinetally.llm.packing import Packer, Piece


def squares(levels, size):
    """The sum over fill levels of the squared number of sequences that are partly filled to them."""
    return sum(n * n for n in np.bincount([level for level in levels if level < size], minlength=1))


def test_every_placement_makes_the_sum_of_squares_smallest():
    size, packer, levels = 24, Packer(24), []
    for n in np.random.default_rng(2).integers(1, 24, 3_000).tolist():
        packer.add(Piece(1, 0, n, np.zeros(n, np.uint32)))
        after = [level for level, open_ in enumerate(packer.open) for _ in open_]
        choices = [squares([*levels, n], size)]
        for at in {level for level in levels if level + n <= size}:
            moved = list(levels)
            moved[moved.index(at)] += n
            choices.append(squares(moved, size))
        assert squares(after, size) == min(choices)
        levels = after
