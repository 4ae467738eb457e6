"""Helpers to avoid rebuilding and re-evaluating large column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize a function that builds column expressions from hashable arguments.

    Every operator in an expression is a call into the JVM, and the expressions shared by all jobs
    have hundreds. Columns are bound to one JVM, so they are cached per SparkContext.
    """

    @lru_cache
    def cached_build(_: SparkContext, *args: object, **kwargs: object) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is reused or nested in a lambda."""
    return F.transform(F.array(value), func)[0]
