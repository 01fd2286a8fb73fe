"""Exceptions shared across the library."""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit does not converge within its iteration limit."""

    def __init__(self, name: str, max_iterations: int):
        super().__init__(f"{name} did not settle within {max_iterations} steps")
