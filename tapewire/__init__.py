"""tapewire: market-news and retail-sentiment analytics on Spark.

The package turns landed feed payloads (news lists, popularity rankings,
quote lookups, forum pages and language-model answers) into deduplicated,
keyword-tagged news, daily keyword summaries, named ranking snapshots,
watchlists, forum digests and morning-report tables.  Every operator is a
function from DataFrames to DataFrames; whole jobs live in ``tapewire.plans``
and continuous versions in ``tapewire.streaming``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
