"""Prepare a text corpus for language-model training.

| Module               | Operator                                                      |
| -------------------- | ------------------------------------------------------------- |
| `url_filter`         | Allow or block pages based on rules and host reputation       |
| `html_extraction`    | Extract the main text of web pages, removing site boilerplate |
| `language_id`        | Identify the language of each text                            |
| `secret_scan`        | Detect credentials, scanning each distinct text once          |
| `line_dedup`         | Remove exact and near-duplicate lines                         |
| `simhash_dedup`      | Cluster near-duplicate documents                              |
| `substring_dedup`    | Deduplicate repeated passages                                 |
| `decontamination`    | Detect documents that contain benchmark items                 |
| `mixing`             | Compute sampling rates for each domain's target token share   |
| `nearest_neighbours` | Find the nearest embeddings at a calibrated recall            |

`queries` applies each operator to the tables in a data folder, and `cli` to any Parquet table. Most
operators scan their input more than once, so materialize expensive DataFrames before passing them in.
"""
