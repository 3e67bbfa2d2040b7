"""Readers for the landed fulfilment tables and raw documents."""
