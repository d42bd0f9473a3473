"""Ingestion of CSV folders with schema drift into typed feed tables."""
