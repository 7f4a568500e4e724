"""Source table definitions for the text corpus."""

from tickpane.sources.tables import SourceTable

DOCUMENTS = SourceTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = SourceTable("benchmark", "item_id bigint, text string")
LABELS = SourceTable("labels", "doc_id bigint, quality bigint")
CONVERSATIONS = SourceTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
