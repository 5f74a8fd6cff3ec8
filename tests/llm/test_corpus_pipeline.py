import corpus_pipeline
from riskframe.llm import (html_text, language_spans, nearest_neighbours, packing, personal_data, quality_model, simhash_dedup,
                           source_mixing, suffix_dedup, url_filter)


def test_stages_pass_on_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(300).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, odd_dir)
        assert result.columns == docs.columns and result.count() > 0, name
        assert stage(spark, docs.limit(0), odd_dir).count() == 0, name


def test_every_job_covers_tables_with_gaps_and_repeats(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    for job in (language_spans.document_languages, personal_data.personal_data_report, quality_model.document_quality,
                simhash_dedup.document_components, source_mixing.source_mix, suffix_dedup.document_repeats):
        assert job(spark, odd_dir).count() == documents, job
    assert html_text.page_texts(spark, odd_dir).count() == url_filter.page_verdicts(spark, odd_dir).count() == pages
    assert packing.packed_documents(spark, odd_dir).count() >= documents
    assert nearest_neighbours.embedding_neighbours(spark, odd_dir).count() > 0
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
