"""CLI commands. Each one reads its input paths, runs a job and reports the result."""

from wattmill.commands import analysis, averages, ingest, streams, tables, timing

COMMANDS = [
    command
    for module in (ingest, averages, streams, tables, timing, analysis)
    for command in module.COMMANDS
]

# Help text is keyed by parameter name, which has the same meaning in every command.
PARAMETER_HELP = {
    "acks": "how many Kafka replicas must confirm a message",
    "after": "the id of the later run",
    "archive": "a collection of archived reading documents",
    "batch_size": "the most files, or Kafka messages, in one batch",
    "before": "the id of the earlier run",
    "cap": "take no more than this many from each file or document",
    "collection": "a folder of JSON documents, one to a line",
    "count": "how many messages to take from each partition",
    "csv_files": "a CSV file, a folder of them or a glob pattern",
    "data_dir": "a folder of tables named TABLE.parquet",
    "drain": "stop once the present backlog is done",
    "follow": "keep waiting for new documents",
    "history": "a Parquet table of past readings",
    "hour": "the epoch second at which the hour starts",
    "job": "what to keep current",
    "kind": "what the store holds",
    "landed": "a folder of numbered documents",
    "log_files": "a console log, a folder of them or a glob pattern",
    "measure": "which property to average",
    "model": "the folder of the model's coefficients",
    "n_clusters": "the most groups to form",
    "n_trials": "how often to time each setting",
    "name": "the query",
    "output": "a folder that does not exist yet",
    "position": "where a new store starts: earliest, latest or PARTITION:OFFSET,...",
    "quarantine": "the store to which rejected input is appended",
    "readings": "a Parquet table of typed readings",
    "result_store": "the store to which the last trial's averages are appended",
    "rows_per_file": "how many readings make a full file",
    "run": "the id of a saved run",
    "run_id": "save under this id, which makes the run safe to repeat",
    "settings": "the partition counts to try",
    "size": "how many records make a full document",
    "store": "the folder in which results are kept from run to run",
    "strict": "save nothing unless the whole input is flawless",
    "text_files": "a text file, a folder of them or a glob pattern",
    "threshold": "the score above which a day is flagged",
    "topic": "a folder of messages, or kafka://host:port/name",
    "train_before": "the epoch second at which the held-out time starts",
    "trial_store": "the store to which the trials are appended",
    "trial_table": "a Parquet table or store of trials",
    "wait": "seconds to wait for the collection to be marked complete",
    "work_dir": "the folder for the messages, documents and progress of this input",
}
