"""Access control, maintenance and reporting for the stored question corpus."""
