"""Column expressions shared by the operators; all run JVM-side inside whole-stage codegen."""

from cinerank.functions.hashing import keyed_gauss, keyed_hash, keyed_uniform, max_abs_gauss
from cinerank.functions.parsing import integer_field, number_field, strip_blanks
from cinerank.functions.vectors import cap, dot

__all__ = [
    "keyed_hash", "keyed_uniform", "keyed_gauss", "max_abs_gauss",
    "integer_field", "number_field", "strip_blanks", "dot", "cap",
]
