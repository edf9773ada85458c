"""Column expressions shared by the transforms: lenient text parsing, arrears arithmetic,
days-past-due buckets and calendar helpers. Every function returns a built-in Spark
``Column`` so that plans stay inside whole-stage code generation."""
