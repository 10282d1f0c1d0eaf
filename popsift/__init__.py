"""popsift: census record consolidation as composable Spark DataFrame jobs.

The package turns field enumeration tables (buildings, households, persons),
area control, online self-response, a civil house register and a supplementary
survey into one person-level master table, and reports what each step changed.

Layout:
    functions/  column expressions (code normalisation, time parsing, cipher, birth fields)
    operators/  DataFrame -> DataFrame steps (filters, joins, dedup, ids, register, audits)
    sources/    declared-schema readers and guarded, restartable sinks
    plans/      end-to-end jobs that read the tables from a folder and return a DataFrame
    streaming/  Structured Streaming forms of the incremental loads
"""

__version__ = "0.1.0"
