"""Newton's method with step halving, for losses that Spark aggregates in one pass over the data."""

import numpy as np

# The search has converged when the predicted relative decrease in loss is within this tolerance.
TOLERANCE = 1e-11


class NewtonSearch:
    """Minimizes a convex loss: evaluate it at `point`, call `take` with the Newton step, and repeat until `done`."""

    def __init__(self, start: np.ndarray):
        self.point = start
        self.loss = np.inf
        self.done = False
        self._best_point = start

    def take(self, loss: float, gradient: np.ndarray, step: np.ndarray) -> None:
        """Apply the next step or, if the previous one overshot, backtrack by halving it."""
        if not loss <= self.loss:
            self.point = (self._best_point + self.point) / 2
            return
        self._best_point, self.loss = self.point, loss
        self.point = self.point - step
        self.done = gradient @ step / 2 <= TOLERANCE * loss
