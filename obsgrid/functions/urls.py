"""URL parsing, file name sanitization and link extraction from index pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    split,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES_PATTERN = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE_PATTERN})*+"
_NON_HREF_ATTRIBUTE_PATTERN = (
    rf"[\s/]*+(?!href\s*+=)[^\s/>=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
)

# Match each markup construct in full, so that anchor-like text inside a comment, script, style or
# attribute value is skipped. Only real anchors populate the capture group.
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<script[\s/>].*?(?:</script|\z)",
        r"<style[\s/>].*?(?:</style|\z)",
        rf"<a\s(?:{_NON_HREF_ATTRIBUTE_PATTERN})*+[\s/]*+href\s*+(=\s*+{_ATTRIBUTE_VALUE_PATTERN}){_ATTRIBUTES_PATTERN}",
        rf"<[a-z]{_ATTRIBUTES_PATTERN}",
    ]
)
_ASSIGNED_VALUE_PATTERN = r"""(?s)^=\s*+(?:"(.*)"|'(.*)'|(.*))\z"""

# File systems commonly allow 255 bytes in a name; this leaves room for a digest and a suffix.
_MAX_STEM_LENGTH = 160


def extract_hrefs(html: Column) -> Column:
    """Extract the href of every anchor on a page, in document order, with '&amp;' decoded."""
    assignments = array_remove(regexp_extract_all(html, lit(_MARKUP_PATTERN), 1), "")
    return transform(
        assignments,
        lambda assignment: replace(
            regexp_replace(assignment, _ASSIGNED_VALUE_PATTERN, "$1$2$3"),
            lit("&amp;"),
            lit("&"),
        ),
    )


def is_data_link(href: Column) -> Column:
    """Return whether a link points to a station file. 'a.csv.gz' matches; 'A.CSV' does not."""
    return href.contains(".csv")


def index_url(base_url: Column, year: Column) -> Column:
    """Build the URL of a year's index page, with exactly one slash on either side of the year."""
    return concat(rtrim(base_url, lit("/")), lit("/"), year.cast("string"), lit("/"))


def file_url(page_url: Column, href: Column) -> Column:
    """Append a link to its page's URL. Absolute links are appended too, so none points to another host."""
    return concat(page_url, href)


def url_scheme(url: Column) -> Column:
    """Extract a URL's scheme in lower case. Return an empty string unless it is followed by '://'."""
    return lower(regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1))


def url_host(url: Column) -> Column:
    """Extract a URL's hostname in lower case, without user info or port."""
    return lower(regexp_extract(url, r"://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1))


def percent_decode(text: Column) -> Column:
    """Decode percent escapes as UTF-8, leaving '+' and any '%' outside a valid escape unchanged."""
    text = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(text, lit("+"), lit("%2B")))


def url_file_name(url: Column) -> Column:
    """Return the file name for a download: the percent-decoded text after the last slash."""
    return percent_decode(substring_index(url, "/", -1))


def is_safe_name(name: Column) -> Column:
    """Return whether a file name can be extracted to a directory without path traversal."""
    return ~name.isin("", ".", "..") & ~name.rlike(r"[/\\\x00-\x1f]")


def safe_file_stem(text: Column) -> Column:
    """Encode any text as a portable, non-hidden file name. Distinct inputs produce distinct names."""
    stem = url_encode(text)
    for char in "._*":
        stem = replace(stem, lit(char), lit(f"%{ord(char):02X}"))
    hashed_stem = concat(
        substring(stem, 1, _MAX_STEM_LENGTH), lit("-"), sha2(text, 256)
    )
    return when(length(stem) <= _MAX_STEM_LENGTH, stem).otherwise(hashed_stem)


def safe_relative_path(directory: Column, file_name: Column) -> Column:
    """Build a relative file path from an untrusted directory, preventing path traversal.

    Segments are escaped if they would leave the destination, be hidden from Spark, be mistaken for an
    archive or be invalid on a file system. An empty segment becomes '%'. Distinct directories produce
    distinct paths.
    """

    def sanitize_segment(segment: Column) -> Column:
        is_safe = is_safe_name(segment) & ~segment.rlike(r"^[._]|[%:]|\.zip\z")
        is_short = octet_length(segment) <= _MAX_STEM_LENGTH
        return (
            when(is_safe & is_short, segment)
            .when(segment == "", "%")
            .otherwise(safe_file_stem(segment))
        )

    return concat_ws("/", transform(split(directory, "/"), sanitize_segment), file_name)
