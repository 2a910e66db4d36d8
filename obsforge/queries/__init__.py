"""Entry points for all jobs and reports, each taking a SparkSession and the input table folder.

Each returns a DataFrame. Jobs that write data accept an `output` folder and default to the shared
scratch folder, which persists until the application ends.
"""
