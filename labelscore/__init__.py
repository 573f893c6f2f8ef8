"""labelscore: multi-label evaluation of report labelling on Spark.

Cases arrive as manual scoring sheets, pairs of free-text reports, or stored
language-model replies.  Every path is turned into one verdict table
``(case, condition, outcome)`` with native DataFrame expressions, and one
aggregation turns verdicts into per-condition confusion matrices with
sensitivity, specificity and agreement.

Subpackages:

* ``sources``   - readers for tables, CSV folders, workbooks and prompt configs
* ``functions`` - Column-level expressions (label cleaning, text splitting,
                  reply parsing, metrics)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs that read named tables from a folder
* ``streaming`` - Structured Streaming jobs over incoming replies
"""

__version__ = "0.1.0"
