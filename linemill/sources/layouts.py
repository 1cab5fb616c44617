"""Declarative layouts that parse lines into typed records and report validation failures.

Parsing never fails and never drops a line. It adds the parsed fields and a ``status`` column, and
the caller decides how to handle each status.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, length, lit, size, substring, when

from linemill.functions.choices import map_value
from linemill.functions.text import is_blank, whitespace_fields
from linemill.operators.columns import evaluate_once

OK = "ok"
DEFAULTED = "defaulted"
BLANK = "blank"
SHORT = "short"
LONG = "long"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"


@dataclass(frozen=True)
class Field:
    """A field definition in a layout.

    :param at: the field's 1-based position in a delimited line, or its first and last 1-based
        character positions in a fixed-width line.
    :param convert: converts the raw string to a typed value, or to null if it is invalid. If
        omitted, the field remains an unvalidated string.
    :param unreadable: the line's status when conversion fails; with ``None`` the line is
        accepted and the field is null.
    :param default: the raw string to use when a delimited line ends before this field.
    :param missing: a valid sentinel value that means "not measured" and is replaced with null.
    :param source: the column that a fixed-width field is extracted from.
    """

    name: str
    at: int | tuple[int, int]
    convert: Callable[[Column], Column] | None = None
    unreadable: str | None = BAD_NUMBER
    default: str | None = None
    missing: int | None = None
    source: str = "line"


@dataclass(frozen=True)
class Layout(ABC):
    """Base class for delimited and fixed-width layouts."""

    fields: Sequence[Field]

    @property
    def names(self) -> list[str]:
        """The names of the fields, in order."""
        return [field.name for field in self.fields]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the parsed fields and a ``status`` to every line."""
        converted = self._converted()
        field_cols = []
        for field in self.fields:
            value = col(field.name) if field.convert else self._text(field)
            if field.missing is not None:
                value = when(value != field.missing, value)
            field_cols.append(value.alias(field.name))
        status = self._status({name: col(name) for name in converted})
        return evaluate_once(self._prepare(lines), **converted).select(
            *lines.columns, *field_cols, status.alias("status")
        )

    def records(self, lines: DataFrame) -> DataFrame:
        """Return the lines that match the layout, with their parsed fields."""
        return self.parse(lines).filter(is_accepted()).drop("status")

    def _converted(self) -> dict[str, Column]:
        return {f.name: f.convert(self._text(f)) for f in self.fields if f.convert}

    def _status(self, converted: Mapping[str, Column]) -> Column:
        checks = self._shape_problems() + [
            (converted[field.name].isNull(), field.unreadable)
            for field in self.fields
            if field.convert and field.unreadable
        ]
        # Only a line that fails validation can be blank, so valid lines skip the blank check.
        blank_status = when(is_blank(col("line")), BLANK)
        status = when(col("line").isNull(), BLANK)
        for condition, error_status in checks:
            status = status.when(condition, blank_status.otherwise(error_status))
        return status.otherwise(self._accepted_status())

    def _accepted_status(self) -> Column:
        return lit(OK)

    @abstractmethod
    def _prepare(self, lines: DataFrame) -> DataFrame:
        """Add the intermediate columns that the fields are extracted from."""

    @abstractmethod
    def _text(self, field: Field) -> Column:
        """Return a field's raw string from the prepared lines."""

    @abstractmethod
    def _shape_problems(self) -> list[tuple[Column, str]]:
        """Return a ``(failure condition, status)`` pair for each structural check."""


@dataclass(frozen=True)
class SplitLayout(Layout):
    """Layout for lines tokenized by ``split``. Extra tokens are ignored unless ``exact`` is set."""

    split: Callable[[Column], Column] = whitespace_fields
    exact: bool = False

    @staticmethod
    def check_mixed(
        lines: DataFrame,
        layout_col: str,
        layouts: Mapping[str, "SplitLayout"],
        default: "SplitLayout",
    ) -> DataFrame:
        """Add each line's ``status`` in one pass, using the layout selected by ``layout_col``."""

        def dispatch_by_layout(build_expr: Callable[[SplitLayout], Column]) -> Column:
            exprs = {name: build_expr(layout) for name, layout in layouts.items()}
            return map_value(col(layout_col), exprs, build_expr(default))

        tokenized_df = evaluate_once(
            lines, _pieces=dispatch_by_layout(lambda layout: layout.split(col("line")))
        )
        status = dispatch_by_layout(lambda layout: layout._status(layout._converted()))
        return evaluate_once(tokenized_df, status=status).drop("_pieces")

    @property
    def _width(self) -> int:
        return max(field.at for field in self.fields)

    def _prepare(self, lines: DataFrame) -> DataFrame:
        return evaluate_once(lines, _pieces=self.split(col("line")))

    def _text(self, field: Field) -> Column:
        text = get("_pieces", field.at - 1)
        return text if field.default is None else coalesce(text, lit(field.default))

    def _shape_problems(self) -> list[tuple[Column, str]]:
        min_tokens = max(field.at for field in self.fields if field.default is None)
        extra_token_checks = (
            [(size("_pieces") > self._width, LONG)] if self.exact else []
        )
        return [(size("_pieces") < min_tokens, SHORT), *extra_token_checks]

    def _accepted_status(self) -> Column:
        return when(size("_pieces") < self._width, DEFAULTED).otherwise(OK)


@dataclass(frozen=True)
class FixedWidthLayout(Layout):
    """Layout for fields at fixed character positions. Text after the last field is ignored.

    A line truncated mid-field gets the ``SHORT`` status, as parsing it would turn 200 into 20.
    """

    def only(self, *names: str) -> "FixedWidthLayout":
        """Return a layout that parses and validates only the given fields."""
        return FixedWidthLayout([field for field in self.fields if field.name in names])

    def _prepare(self, lines: DataFrame) -> DataFrame:
        raw_cols = {
            f"_{f.name}": substring(f.source, f.at[0], self._width(f))
            for f in self.fields
        }
        return evaluate_once(lines, **raw_cols)

    def _text(self, field: Field) -> Column:
        return col(f"_{field.name}")

    def _shape_problems(self) -> list[tuple[Column, str]]:
        last_field = max(
            (f for f in self.fields if f.source == "line"),
            key=lambda field: field.at[1],
        )
        return [(length(self._text(last_field)) < self._width(last_field), SHORT)]

    @staticmethod
    def _width(field: Field) -> int:
        start, end = field.at
        return end - start + 1


def is_accepted() -> Column:
    """Return whether a parsed line matches its layout."""
    return col("status").isin(OK, DEFAULTED)


def is_malformed() -> Column:
    """Return whether a parsed line is non-blank and does not match its layout."""
    return ~col("status").isin(OK, DEFAULTED, BLANK)
