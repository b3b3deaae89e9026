"""Fixed rules of the tracker-log audit: markers, patterns, tokens, statuses and reasons.

Patterns are Java regular expressions, passed to Spark through the Column API so
that SQL string escaping never applies. ``(?U)`` makes ``\\s``, ``\\b`` and case
folding Unicode-aware. All patterns except HEADER are unanchored searches.
"""

# Record marker line prefixes.
START_PREFIX = "--- START EVENT"
END_PREFIX = "--- END EVENT"

# A valid START line: the prefix, white space, the decimal id, white space, '---'.
# Any text may follow.
HEADER = r"(?U)^--- START EVENT\s+([0-9]+)\s+---"

# Email addresses. The match is ``[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}`` ignoring
# case; the leading guard only lets a match start where a left-to-right search
# could start one, and the possessive local part stops quadratic backtracking on
# long runs of address characters with no '@'.
EMAIL = r"(?iU)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++@[a-z0-9.-]+\.[a-z]{2,}"

# Tracker collection URLs: http(s) links to a /collect? or /track? endpoint. A match
# starts at the run of characters that holds the link, whose text before the link is
# group 1; so each run is searched once, however many 'http://' it contains.
TRACKER_URL = r"(?iU)(?<![^\s\"'])(?>([^\s\"']*?)https?://)[^\s\"']+/(?:collect|track)\?[^\s\"']*"

# Tracker networks, tried in this order on the folded text; the first rule that
# matches anywhere names the tracker.
TRACKER_RULES = (
    ("analytics-beacon", r"(?iU)\btr[4a]ck\.ana[l1]yt[i1]cs-beac[o0]n\.[i1][o0]\b"),
    ("ad-metrics", r"(?iU)\bpx\.ad-m[3e]tr[i1]cs\.net\b"),
    ("telemetry-hub", r"(?iU)\bc[o0][l1][l1]ect\.te[l1]emetry-hub\.c[o0]m\b"),
)
# The networks' own hosts, in the order of the rules.
TRACKER_HOSTS = ("track.analytics-beacon.io", "px.ad-metrics.net", "collect.telemetry-hub.com")
UNKNOWN_TRACKER = "UNKNOWN"

# Day, month and year separated by '.', '/' or '-'; '?' placeholders allowed.
DATE = r"([0-9]{1,2}|\?{1,2})[./-]([0-9]{1,2}|\?{1,2})[./-]([0-9]{2,4}|\?{2,4})"
DATE_SEPARATORS = r"[./-]"

# Size field on the folded text, where SIZE reads 512E, B reads 8 and SZ reads 52.
SIZE = r"(?iU)512E[:\s]*(?:(?:8[:\s]|52[:\s]|[$])\s*)?([0-9]{1,3}(?:,[0-9]{3})*)"

# A size label followed within ten characters (line breaks too) by an asterisk,
# searched in the raw record text.
MASKED_SIZE = r"(?isU)(?:SIZE|512E)[:\s]*.{0,10}\*"

# Replacement tokens.
EMAIL_TOKEN = "[REDACTED-EMAIL]"
TRACKER_URL_TOKEN = "[REDACTED-TRACKER-URL]"

# Look-alike characters folded after NFKC, case-sensitive: O o Ð -> 0, l I -> 1,
# S -> 5, Z -> 2, B -> 8, em and en dash -> '-'.
HOMOGLYPHS_FROM = "OolISZB\u2014\u2013\u00d0"
HOMOGLYPHS_TO = "0011528--0"

# Line breaks that split a record into lines: CR LF, LF, CR, VT, FF, the
# information separators 1C-1E, NEL, LINE SEPARATOR and PARAGRAPH SEPARATOR.
LINE_BREAKS = r"\r\n|[\n\r\u000B\u000C\u001C\u001D\u001E\u0085\u2028\u2029]"
# The same breaks except LF: text without any of them is already split at LF only.
OTHER_LINE_BREAKS = r"[\r\u000B\u000C\u001C\u001D\u001E\u0085\u2028\u2029]"

# Limits.
MAX_EVENT_BYTES = 65_536
MAX_RECORD_LINES = 50
MAX_SIZE_DIGITS = 4_300

# Statuses, from best to worst.
SANITIZED = "SANITIZED"
SANITIZED_2 = "SANITIZED_2"
REVIEW = "REVIEW"
STATUSES = (SANITIZED, SANITIZED_2, REVIEW)

# Export queues by status; anything else goes to the review queue.
QUEUE_BY_STATUS = {SANITIZED: "sanitized", SANITIZED_2: "sanitized_corrected"}
REVIEW_QUEUE = "review_queue"
QUEUES = ("sanitized", "sanitized_corrected", "review_queue")

# Routing reasons.
REASON_TOO_LARGE = f"Event too large (>{MAX_EVENT_BYTES} bytes)"
REASON_DATE_MISSING = "Timestamp missing"
REASON_DATE_PLACEHOLDER = "Timestamp hallucinated"
REASON_MONTH_PREFIX = "Invalid month: "
REASON_YEAR_FIXED = "Year auto-corrected (2-digit)"
REASON_SIZE_MASKED = "Size field corrupted (asterisk)"
REASON_PII = "PII detected and redacted (email)"
REASON_SIZE_MISSING = "Size field missing"
REASON_SIZE_PARSE = "Size parse error"

# Framing reject reasons.
REJECT_TRUNCATED = "truncated"
REJECT_TOO_MANY_LINES = "too_many_lines"
REJECT_BAD_HEADER = "bad_header"
REJECT_NULL_TEXT = "null_text"
REJECT_NULL_ID = "null_id"

# Dead-letter errors for rows that cannot be processed at all.
ERROR_NULL_TEXT = "null raw_text"
ERROR_NULL_ID = "null event_id"
