"""Column expressions shared by every operator."""

from ventana.functions.columns import (
    blank,
    div_half_up,
    is_non_empty,
    not_blank,
    pos,
    round_double,
    sum0,
)
