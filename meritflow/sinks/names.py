"""Build sheet paths from labels, relative to the run folder."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that file systems or Hadoop reject in names, plus hidden-file markers.
_INVALID_NAME_PATTERN = r"\A[._]|[/:\x00-\x1f\x7f]|\._COPYING_\z"
_NON_ASCII_PATTERN = r"[^\x00-\x7f]"
# Characters to percent-encode, in addition to a leading dot or underscore.
_ESCAPE_PATTERN = r"[%/\\:\x00-\x1f\x7f]"

# File names are limited to 255 bytes, some reserved for the extension and Hadoop's checksum files.
# The readable prefix of a sanitized name leaves room for its digest.
_MAX_NAME_BYTES = 246
_READABLE_PREFIX_LENGTH = 50
_DIGEST_DIGITS = 24


@dataclass(frozen=True)
class SheetPath:
    """A path template with column placeholders, such as ``results/{stream}/{district}``.

    If ``escaped`` is set, percent signs, slashes, backslashes, colons, control characters and a
    leading dot or underscore in a label are percent-encoded (``%`` plus two hex digits). This
    maps arbitrary text to a name that consumers can derive themselves.
    """

    template: str
    escaped: bool = False
    extension: str = ".csv"

    @property
    def fields(self) -> list[str]:
        return list(dict.fromkeys(field for _, field in self._parts() if field))

    @property
    def root(self) -> str:
        """The base folder of all sheets, or an empty string for the run folder itself."""
        return self.template.partition("{")[0].rpartition("/")[0]

    @property
    def slug(self) -> str:
        """The template with braces removed and slashes replaced by dashes."""
        return re.sub(r"[{}]", "", self.template).replace("/", "-")

    def spelt_out(self) -> Column:
        """Return a sheet's logical path, which may not be a valid file system path."""
        return self._filled(self._label)

    def location(self, allow_unicode: bool = True) -> Column:
        """Return a sheet's physical file or folder path, unique for each logical path.

        A label is sanitized only if it is empty, too long or invalid (e.g. it would escape the
        folder or hide the file). Invalid characters become dashes, and a digest of the full label
        is appended.
        """
        invalid_pattern = (
            _INVALID_NAME_PATTERN
            if allow_unicode
            else f"{_INVALID_NAME_PATTERN}|{_NON_ASCII_PATTERN}"
        )

        def sanitize_label(field: str) -> str:
            label = self._label(field)
            prefix = f"regexp_replace(left({label}, {_READABLE_PREFIX_LENGTH}), r'{invalid_pattern}', '-')"
            sanitized = f"{prefix} || '~' || left(sha2({label}, 256), {_DIGEST_DIGITS})"
            has_valid_length = (
                f"{label} != '' AND octet_length({label}) <= {_MAX_NAME_BYTES}"
            )
            return f"if({has_valid_length} AND {label} NOT RLIKE r'{invalid_pattern}', {label}, {sanitized})"

        return self._filled(sanitize_label)

    def _label(self, field: str) -> str:
        if not self.escaped:
            return f"string({field})"
        needs_escape = f"c RLIKE r'{_ESCAPE_PATTERN}' OR i = 0 AND c IN ('.', '_')"
        escape_char = f"(c, i) -> if({needs_escape}, '%' || hex(c), c)"
        return f"array_join(transform(split({field}, ''), {escape_char}), '')"

    def _parts(self) -> list[tuple[str, str | None]]:
        parsed = Formatter().parse(self.template + self.extension)
        return [(text, field) for text, field, _, _ in parsed]

    def _filled(self, field_to_sql: Callable[[str], str]) -> Column:
        pattern = "".join(
            text + ("%s" if field else "") for text, field in self._parts()
        )
        values = (F.expr(field_to_sql(field)) for _, field in self._parts() if field)
        return F.format_string(pattern, *values)
