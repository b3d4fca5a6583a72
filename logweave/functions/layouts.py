"""Declared layouts of the captured line feeds.

A ``LineLayout`` names a separator and a ``StructType``. ``record(line)`` splits
the line on the separator, requires exactly as many fields as the schema has,
parses each field strictly by its declared type and returns the typed struct,
or NULL when any rule fails. One expression per row: no Python, no exceptions,
usable on batch and streaming input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import fields
from logweave.functions.values import date_value, decimal_value, long_value, utc_datetime_value


@dataclass(frozen=True)
class LineLayout:
    sep: str
    schema: T.StructType
    trim: tuple[str, ...] = ()          # fields stripped of surrounding spaces first
    non_empty: tuple[str, ...] = ()     # text fields that must not be empty
    null_text: str | None = None        # text standing for NULL ...
    nullable: tuple[str, ...] = ()      # ... in these fields only
    choices: dict[str, tuple[str, ...]] = field(default_factory=dict)
    strip_cr: bool = False              # drop one trailing carriage return
    plus_sign: bool = False             # whole numbers may begin with '+'

    def _typed(self, name: str, dtype: T.DataType, text: Column) -> tuple[Column, Column]:
        """(value, ok) for one field."""
        if isinstance(dtype, T.LongType):
            value = long_value(F.regexp_replace(text, r"^[+](?=[0-9])", "") if self.plus_sign else text)
        elif isinstance(dtype, T.DateType):
            value = date_value(text)
        elif isinstance(dtype, T.DoubleType):
            value = decimal_value(text)
        elif isinstance(dtype, T.TimestampType):
            value = utc_datetime_value(text)
        elif isinstance(dtype, T.StringType):
            value = text
        else:
            raise TypeError(f"unsupported field type {dtype} for {name}")
        ok = value.isNotNull()
        if name in self.non_empty:
            ok = ok & (text != "")
        if name in self.choices:
            ok = ok & text.isin(*self.choices[name])
        if name in self.nullable and self.null_text is not None:
            is_null = text == self.null_text
            value = F.when(~is_null, value)
            ok = is_null | ok
        return value.cast(dtype).alias(name), ok

    @classmethod
    def from_ddl(cls, sep: str, ddl: str, **rules) -> "LineLayout":
        """A layout for a schema given at run time as 'name type, ...' (bigint, double,
        string, date or timestamp); ``rules`` are the other layout fields."""
        return cls(sep=sep, schema=schema_of(ddl), **rules)

    def record(self, line: Column | str) -> Column:
        """The parsed record as a struct of the declared schema, NULL if invalid."""
        line = F.col(line) if isinstance(line, str) else line
        if self.strip_cr:
            line = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
        parts = fields(line, self.sep)
        values, ok = [], F.size(parts) == len(self.schema.fields)
        for i, f in enumerate(self.schema.fields):
            text = F.get(parts, i)
            if f.name in self.trim:
                text = F.trim(text)
            value, field_ok = self._typed(f.name, f.dataType, text)
            values.append(value)
            ok = ok & F.coalesce(field_ok, F.lit(False))
        return F.when(ok, F.struct(*values))

    def parse(self, df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
        """Valid rows only, as ``keep`` columns followed by the declared fields.

        The record is computed once in a projection and expanded by ``inline``
        into zero or one rows. A ``where`` on the record would be pushed below
        the projection by the optimizer, copying the whole parse into the
        filter and evaluating it twice per line.
        """
        tagged = df.select(*keep, self.record(line_col).alias("_rec"))
        return tagged.select(*keep, F.inline(F.when(F.col("_rec").isNotNull(), F.array("_rec"))))

    def split_valid(self, df: DataFrame, line_col: str = "line",
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
        """(valid typed rows, invalid raw rows); every input row lands in exactly one."""
        valid = self.parse(df, line_col, keep)
        invalid = df.where(self.record(line_col).isNull())
        return valid, invalid


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
          "date": T.DateType(), "timestamp": T.TimestampType()}


def schema_of(ddl: str) -> T.StructType:
    """A StructType from 'name type, ...' with the scalar types the feeds use."""
    return T.StructType([T.StructField(name, _TYPES[kind])
                         for name, kind in (item.split() for item in ddl.split(","))])


# Device access log: epoch ms, 16-hex-digit device id, bytes up, bytes down.
TRAFFIC = LineLayout(
    sep="\t",
    schema=schema_of("ts_ms bigint, device_id string, up bigint, down bigint"),
    trim=("ts_ms", "device_id", "up", "down"),
    non_empty=("device_id",),
    strip_cr=True,
)

# News access message: date, epoch ms, user, page, section, action; 'null' marks absent values.
NEWS_MESSAGE = LineLayout(
    sep=" ",
    schema=schema_of("cdate date, ts_ms bigint, userid bigint, pageid bigint, section string, action string"),
    null_text="null",
    nullable=("userid", "pageid", "section"),
    choices={"action": ("view", "register")},
)

# Site visit: date and visitor name.
VISIT = LineLayout(
    sep=" ",
    schema=schema_of("visit_date date, name string"),
    non_empty=("name",),
)

# Product click: user, category, product.
PRODUCT_HIT = LineLayout(
    sep=" ",
    schema=schema_of("user string, category string, product string"),
    non_empty=("user", "category", "product"),
)

# Device reading: device, type, signal strength, reading date.
DEVICE_READING = LineLayout(
    sep=",",
    schema=schema_of("device string, device_type string, signal double, device_date date"),
    trim=("signal",),
)

# Timed word: UTC event time and a word.
TIMED_WORD = LineLayout(
    sep=",",
    schema=schema_of("event_ts timestamp, word string"),
    non_empty=("word",),
)
