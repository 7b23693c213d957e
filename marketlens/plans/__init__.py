"""Jobs that read a folder of tables and run one report, and the end-to-end pipelines."""
