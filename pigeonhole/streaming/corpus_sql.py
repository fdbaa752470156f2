"""DuckDB SQL equivalent of the streaming import's final output table."""

from pigeonhole.plans.inputs_sql import FILES

DATED_TEXTS = f"WITH {FILES} SELECT path, split, category, doc_id, text, modified_at FROM imported"
