from itertools import accumulate

import pytest

from tickloom.functions.folds import StateSchema

RUNNING_TOTAL_STATE = StateSchema(total="bigint", latest="int")


def add_multiples_of_three(state):
    return "step % 3 = 0", RUNNING_TOTAL_STATE.of(
        total=f"{state}.total + step", latest="step"
    )


@pytest.mark.parametrize("length", [1, 8, 9, 64, 513, 9000])
def test_fold_returns_all_states_across_block_boundaries(spark, length):
    fold_args = (
        f"sequence(1, int(id) + {length})",
        RUNNING_TOTAL_STATE.of(total="0"),
        add_multiples_of_three,
    )
    history, final_state = (
        spark.range(1)
        .selectExpr(
            RUNNING_TOTAL_STATE.history(*fold_args),
            RUNNING_TOTAL_STATE.last(*fold_args),
        )
        .first()
    )
    multiples = range(3, length + 1, 3)
    assert history == [(0, None), *zip(accumulate(multiples), multiples)]
    assert final_state == history[-1]
