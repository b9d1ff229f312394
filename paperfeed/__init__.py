"""paperfeed: Spark jobs over the feedback logs of a scientific-paper recommender.

The logs are explicit votes (``rated_papers``), implicit interactions such as reads
(``implicit_interactions``) and a paper catalog with subject codes. The package turns
them into sessions with per-user history, user profiles and vote statistics, a
paper-to-category table, and comparisons of subject-field shares, all as lazy
DataFrame transformations that Spark plans and distributes.

Layout:

- ``functions``: column expressions (ID cleaning, time parsing, field mapping, text formats).
- ``sources``: readers for the raw logs and writers/loaders for stored tables.
- ``operators``: DataFrame -> DataFrame building blocks grouped by topic.
- ``plans``: end-to-end jobs that read a data folder, write their outputs and return a DataFrame.
- ``streaming``: incremental versions of the jobs over a stream of new rows.
"""

__version__ = "0.1.0"
