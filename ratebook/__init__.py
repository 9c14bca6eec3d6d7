"""ratebook: Spark jobs for insurance rating packages.

A rating package is a ZIP archive holding one version of one rating program:
a header, the program's rules and its rate tables, all as XML. ratebook reads
every package of an inbox or a staging area at once and turns them into
DataFrames: package members, headers, rate-table rows, catalogs, flattened
programs and decoded rule steps. It publishes rate tables as partitioned
Parquet, archives packages by date with manifests, exports programs as JSON,
and offers DataFrame operators that apply rate tables and rule vocabulary to
a book of policies.

Modules:

- ``sources``: inbox and staging scans, archive unpacking, manifests.
- ``operators``: headers, rate tables, programs, rule analytics, rating.
- ``sinks``: Parquet, NDJSON, archive and catalog writers.
- ``plans``: whole jobs and named queries over a folder of input tables.
- ``streaming``: the archive and export jobs as Structured Streaming queries.
- ``functions``: column-level helpers shared by the above.
"""

__version__ = "0.1.0"
