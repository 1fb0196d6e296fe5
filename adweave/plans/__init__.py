"""The jobs that turn raw tables into unified ones, composed from the operators."""
