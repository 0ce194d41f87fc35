"""loglens: application-log reports as Spark DataFrame transforms.

``loglens.sources`` reads log folders, line tables and saved reports and
writes report folders; ``loglens.operators`` parses, filters, labels and
aggregates log records; ``loglens.plans`` composes them into the level,
range, interval and longest-message reports and the jobs that run them;
``loglens.streaming`` keeps the same reports current as lines arrive.
"""

__version__ = "0.1.0"
