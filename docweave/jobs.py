"""Every job by name, for the command line (``python -m docweave``)."""

from __future__ import annotations

from docweave.plans import answers, corpus, experiments, feedback, history, inbox, index_jobs, service, streams, volume_log

JOBS = {
    # volume
    "volume_snapshot": volume_log.volume_snapshot,
    "file_version_history": volume_log.file_version_history,
    "duplicate_files": volume_log.duplicate_files,
    "snapshot_diff": volume_log.snapshot_diff,
    "upload_quarantine": volume_log.upload_quarantine,
    "upload_activity_daily": volume_log.upload_activity_daily,
    "retention_expiry": volume_log.retention_expiry,
    # corpus
    "word_scan": corpus.word_scan,
    "word_extract": corpus.word_extract,
    "word_assemble": corpus.word_assemble,
    "ingest_word_volume": corpus.ingest_word_volume,
    "chunk_text": corpus.chunk_text,
    "chunk_table_write": corpus.chunk_table_write,
    "embed_text": corpus.embed_text,
    "chunk_stats_by_folder": corpus.chunk_stats_by_folder,
    "duplicate_chunks": corpus.duplicate_chunks,
    "term_document_frequency": corpus.term_document_frequency,
    "top_terms_by_folder": corpus.top_terms_by_folder,
    "near_duplicate_documents": corpus.near_duplicate_documents,
    "document_neighbors": corpus.document_neighbors,
    # index
    "build_vector_index": index_jobs.build_vector_index,
    "sync_vector_index": index_jobs.sync_vector_index,
    "index_assign_cells": index_jobs.index_assign_cells,
    "vector_search": index_jobs.vector_search,
    "index_search": index_jobs.index_search,
    "index_recall_at_k": index_jobs.index_recall_at_k,
    "index_cell_sizes": index_jobs.index_cell_sizes,
    "kmeans_index_centroids": index_jobs.kmeans_index_centroids,
    "learned_chunk_embedder": index_jobs.learned_chunk_embedder,
    # index versions
    "index_version_audit": history.index_version_audit,
    "evaluate_index_versions": history.evaluate_index_versions,
    "citation_drift": history.citation_drift,
    "document_revisions": history.document_revisions,
    # answering
    "retrieve_passages": answers.retrieve_passages,
    "rag_prompts": answers.rag_prompts,
    "rag_generate": answers.rag_generate,
    "answer_questions": answers.answer_questions,
    "filtered_search": answers.filtered_search,
    "filtered_answer_questions": answers.filtered_answer_questions,
    "hybrid_search": answers.hybrid_search,
    "refresh_and_answer": answers.refresh_and_answer,
    "questions_without_hits": answers.questions_without_hits,
    "evaluate_retrieval": answers.evaluate_retrieval,
    "chunking_experiment": experiments.chunking_experiment,
    "learned_embedder_eval": answers.learned_embedder_eval,
    # inbox
    "question_dedup": inbox.question_dedup,
    "frequent_questions": inbox.frequent_questions,
    "user_question_sessions": inbox.user_question_sessions,
    "late_questions": inbox.late_questions,
    "daily_active_users": inbox.daily_active_users,
    "distinct_users_approx": inbox.distinct_users_approx,
    "question_clusters": inbox.question_clusters,
    "similar_questions": inbox.similar_questions,
    # endpoint log
    "endpoint_latency_percentiles": service.endpoint_latency_percentiles,
    "end_to_end_latency": service.end_to_end_latency,
    "endpoint_status_hourly": service.endpoint_status_hourly,
    "token_usage_by_user": service.token_usage_by_user,
    "unanswered_questions": service.unanswered_questions,
    "response_retries": service.response_retries,
    "source_citation_counts": service.source_citation_counts,
    "never_cited_documents": service.never_cited_documents,
    "stale_citations": service.stale_citations,
    "confidential_citations": service.confidential_citations,
    # ratings
    "feedback_latest": feedback.feedback_latest,
    "feedback_by_document": feedback.feedback_by_document,
    "satisfaction_daily": feedback.satisfaction_daily,
    "negative_feedback_terms": feedback.negative_feedback_terms,
    # streams
    "ingest_word_stream": streams.ingest_word_stream,
    "index_word_stream": streams.index_word_stream,
    "answer_question_stream": streams.answer_question_stream,
    "inbox_stream_landing": streams.inbox_stream_landing,
    "questions_per_window": streams.questions_per_window,
    "feedback_response_stream_join": streams.feedback_response_stream_join,
}
