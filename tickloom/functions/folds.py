"""SQL expressions for stateful folds over arrays, for the few rules where each step depends on the previous one."""

from __future__ import annotations

from collections.abc import Callable

# Maps the current state expression to (update condition, next state). Both may reference the state and ``step``.
Transition = Callable[[str], tuple[str, str]]

BLOCK_SIZES = (4096, 512, 64, 8)


def bind_variables(expr: str, /, **values: str) -> str:
    """Bind variables in a SQL expression. Each value is evaluated once and may reference earlier bindings."""
    for name, value in reversed(values.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr


class StateSchema:
    """Struct schema for a fold's state, given as field names and SQL types. String fields slow down every step."""

    def __init__(self, **fields: str):
        self.fields = fields
        self.type = (
            f"struct<{', '.join(f'{name} {dtype}' for name, dtype in fields.items())}>"
        )

    def of(self, **values: str) -> str:
        """Build a state struct from field expressions. Omitted fields are null."""
        typed_fields = (
            f"CAST({values.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in self.fields.items()
        )
        return f"struct({', '.join(typed_fields)})"

    def last(self, steps: str, initial_state: str, transition: Transition) -> str:
        """Fold over the array ``steps`` and return the final state."""
        should_update, next_state = transition("state")
        return f"aggregate({steps}, CAST({initial_state} AS {self.type}), (state, step) -> IF({should_update}, {next_state}, state))"

    def history(self, steps: str, initial_state: str, transition: Transition) -> str:
        """Fold over the non-empty array ``steps`` and return an array of ``initial_state`` and every updated state.

        Spark copies the entire accumulator at each step. Folding over nested blocks limits that cost to a few states
        per step instead of letting it grow with the array length.
        """

        def build_fold(
            start: str, length: str, initial_acc: str, block_sizes: tuple[int, ...]
        ) -> str:
            states = f"states_{len(block_sizes)}"
            block_start = f"place_{len(block_sizes)}"
            current_state = f"element_at({states}, -1)"
            if not block_sizes:
                should_update, next_state = transition(current_state)
                merge_expr = f"IF({should_update}, concat({states}, array({next_state})), {states})"
                return f"aggregate(slice({steps}, {start}, {length}), {initial_acc}, ({states}, step) -> {merge_expr})"
            block_starts = f"sequence({start}, least({start} + {length} - 1, size({steps})), {block_sizes[0]})"
            block_states = build_fold(
                block_start,
                str(block_sizes[0]),
                f"array({current_state})",
                block_sizes[1:],
            )
            merge_expr = f"concat({states}, slice({block_states}, 2, {block_sizes[0]}))"
            return f"aggregate({block_starts}, {initial_acc}, ({states}, {block_start}) -> {merge_expr})"

        return build_fold(
            "1",
            f"size({steps})",
            f"CAST(array({initial_state}) AS array<{self.type}>)",
            BLOCK_SIZES,
        )
