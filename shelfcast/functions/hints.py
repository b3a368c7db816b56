"""Expressions that change how Spark executes a plan without affecting the result."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, transform


def without_codegen(value: Column | str) -> Column:
    """Return ``value`` unchanged, excluding its projection from whole-stage code generation.

    Spark does not fuse a projection that contains a higher-order function. It still compiles it
    into many small methods, which works better for wide projections than one large method.
    """
    return aggregate(array(), value, lambda acc, _: acc)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return transform(array(value), lambda bound: body(bound))[0]
